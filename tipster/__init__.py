"""Forecast tournament analytics on Spark.

The package turns the raw tables of a weekly stock-direction forecasting
tournament (submitted prediction files, realised targets, a feature panel,
orchestrator and warehouse logs, a rate card and a ledger) into scores,
ensembles, prizes, usage charges and balances, all as Spark DataFrame jobs.

Layout:
    sources    typed readers for the tables and for submitted files
    functions  column builders shared by many jobs (metrics, money, calendar)
    operators  DataFrame -> DataFrame jobs, one module per domain
    plans      ready-made jobs of (spark, data_dir) -> DataFrame
    streaming  Structured Streaming forms of the billing and ingest jobs
"""

__all__ = ["session"]
