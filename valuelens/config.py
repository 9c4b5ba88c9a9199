"""Business assumptions and the product catalogue, as frozen parameters."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ClvAssumptions:
    """Economics of one churn-book customer (money in the account currency)."""
    seed: int = 42
    noise_mean: float = 1.0
    noise_sd: float = 0.1
    ftp_low: float = 0.20
    ftp_high: float = 0.30
    balance_yield: float = 0.04
    salary_yield: float = 0.005
    revenue_floor: float = 50.0
    cost_base: float = 100.0
    cost_per_product: float = 50.0
    cost_active: float = 25.0
    pd_anchor_score: float = 850.0
    pd_divisor: float = 2500.0
    pd_floor: float = 0.005
    pd_cap: float = 0.25
    discount_rate: float = 0.10
    horizon: int = 5
    confidence_prefix: str = "prediction_confidence"


@dataclass(frozen=True)
class Product:
    """One cross-sell product: code, display name, source column and value rule."""
    code: str
    name: str
    column: str
    base_value: float
    balance_share: float = 0.0
    eligible_when_column_is: str | None = None


@dataclass(frozen=True)
class Catalog:
    """Products in tie-break order: an earlier product wins an equal expected value."""
    products: tuple[Product, ...] = field(default_factory=lambda: (
        Product("term_deposit", "Term Deposit", "y", 300.0, 0.05, None),
        Product("housing_loan", "Housing Loan", "housing", 1500.0, 0.0, "no"),
        Product("personal_loan", "Personal Loan", "loan", 800.0, 0.0, "no"),
    ))

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(p.code for p in self.products)

    def by_code(self, code: str) -> Product:
        return next(p for p in self.products if p.code == code)


DEFAULT_CLV = ClvAssumptions()
DEFAULT_CATALOG = Catalog()
