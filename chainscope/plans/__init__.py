"""End-to-end jobs.  Each job is a function of (spark, tables_dir, ...) that
reads the ledger tables under ``tables_dir`` and returns a DataFrame; jobs that
persist results write them under the session's shared folder first.  SQL
constants beside a job state the same result for DuckDB over the same tables
and serve as its independent check."""
