"""bankstar: retail-bank analytics on Apache Spark.

Loads raw bank extracts (district, account, client, disp, card, loan,
standing_order, trans), flattens them into a star schema with a generated
calendar, builds yearly pivot reports and client-level features, and runs
the mining tasks (loan-status classification, client segmentation,
turnover forecast, repayment reliability) as DataFrame and MLlib jobs.

Sub-packages:
    sources    declared schemas, typed readers for parquet and ';' CSV folders
    functions  column expressions (packed dates, client age, status codes, rounding)
    operators  DataFrame -> DataFrame building blocks (star, joins, pivots, features, ML)
    plans      jobs that read a source folder and compose operators into results
    streaming  Structured Streaming jobs over arriving transaction files
"""

__version__ = "0.1.0"
