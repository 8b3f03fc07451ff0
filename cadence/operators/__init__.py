"""DataFrame-to-DataFrame steps: reports, backfills, bookkeeping, payment,
claim and policy analytics, data quality, intake and the risk model."""
