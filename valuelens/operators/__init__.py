"""DataFrame operators: ingest, lifetime value, reports, offers, evaluation and models."""
