"""The jobs: models, reports, receivables, stock, reconciliation, demand and churn."""
