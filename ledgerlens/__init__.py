"""ledgerlens: analytics for an equipment trading business, as Spark jobs.

``sources`` reads, validates and writes tables; ``functions`` holds shared
column expressions; ``operators`` holds table-to-table rules, checks and
model helpers; ``plans`` holds the jobs (models, reports, receivables, stock,
reconciliation, demand and churn); ``streaming`` keeps stock, profit and the
ledger current from streams.  ``ledgerlens.cli`` runs any job by name.
"""
