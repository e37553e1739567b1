"""ratewise: app-catalog and user-review analytics on Spark.

The package turns raw app listings and landed reviews into a catalog, a review
table, rating KPIs and trends, cleans dirty review batches, flags reviews whose
text contradicts their score, and maintains a star schema with an incremental
fact table, type-2 app history and declared data checks.

Layout:
    functions/  column expressions (parsers, keys, calendar, sentiment)
    sources/    table readers and writers (parquet, CSV, JSON lines)
    operators/  DataFrame -> DataFrame transformations
    plans/      whole jobs and per-query entry points taking (spark, folder)
    streaming/  Structured Streaming versions of the landing-time jobs
"""

__version__ = "0.1.0"
