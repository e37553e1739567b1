"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.session import new_run_dir

#: Settings for the time of a write: shuffle files are deleted as soon as it ends, and Python
#: gets few rows and few bytes at once, as texts can be long.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
             "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
             "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: later stages reread the files instead of repeating the work
    when an executor is lost.  What the write shuffled leaves the disks with it.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, job)
    before = {key: spark.conf.get(key) for key in _SETTINGS}
    try:
        for key, value in _SETTINGS.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
