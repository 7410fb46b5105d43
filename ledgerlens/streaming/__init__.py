"""Structured Streaming jobs that keep stock, profit and the ledger current.

Each job reads new Parquet files as they land, de-duplicates rows by id in
streaming state (so a row repeated across batches or replayed after a
restart counts once), and records its progress in a checkpoint folder, so a
restart resumes where the last committed batch ended.
"""
