"""shelfwise: retail stock-ledger and sales analytics as Spark DataFrame jobs.

The package turns a weekly store x product stock ledger, order lines and three
master tables (stores, products, suppliers) into cleaned facts, data-quality
audits, business queries, KPI tables, demand forecasts, stock-risk alerts and a
reconciled star schema.  Every operator is a plain function from DataFrames to
a DataFrame, so Catalyst sees one lazy plan per job.

Layout:
  functions/  column expressions and check helpers shared by the operators
  sources/    readers and writers (Parquet tables, CSV exports)
  operators/  the domain operators, one module per subject
  plans/      jobs of (spark, data_dir) that chain operators end to end
  streaming/  Structured Streaming ingestion and windowed aggregates
"""

__version__ = "0.1.0"
