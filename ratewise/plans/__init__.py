"""Whole jobs and per-query entry points.

Every entry point takes ``(spark, folder)``: the folder holds the raw input
tables as parquet (``app_listings``, ``review_records``,
``review_batch_rows``, ``review_drift_rows``, ``catalog_update_lines``,
``review_pages``).  Jobs that write results put them in a new folder under
the session's checkpoint directory (see ``ratewise.session``) unless an
output folder is given, and return what they wrote, read back.
"""
