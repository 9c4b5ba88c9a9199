"""valuelens: customer-value analytics for a retail bank, built on Spark DataFrames.

Two halves share one toolkit:

* lifetime value: current churn-book accounts plus churn-model predictions become
  five-year, credit- and churn-adjusted customer lifetime value, with the portfolio
  reports a value dashboard needs;
* cross-sell: cleaned campaign contacts and propensity scores become product
  values, eligible expected values, next-best offers, ranked call lists and model
  evaluation tables.

Everything is a ``DataFrame -> DataFrame`` function or a ``Column`` builder, so it
composes with ``df.transform`` and lets Catalyst plan the work.
"""

__version__ = "0.1.0"
