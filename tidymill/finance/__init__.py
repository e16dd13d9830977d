"""Sales exports: cleaning and loading, monthly rankings, data quality, totals and trends."""
