"""Table-to-table rules, data quality checks, numbering, encoding, splits and metrics."""
