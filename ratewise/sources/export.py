"""Exports: JSON lines, CSV with header, bucketed JSON array documents, and
raw JSON landing read back with an inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.text import null_tokens_to_null
from ratewise.functions.times import iso_timestamps_everywhere

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Columns of a raw review record.
REVIEW_TYPES = {
    "reviewId": "string", "app_id": "string", "app_name": "string", "userName": "string", "content": "string",
    "score": "bigint", "thumbsUpCount": "bigint", "reviewCreatedVersion": "string", "at": "string",
    "replyContent": "string", "repliedAt": "string", "landed_at": "timestamp", "seq": "bigint"}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_MICROS + "XXX",
    "timestampNTZFormat": ISO_MICROS,
    "encoding": "UTF-8",
}

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite a JSON-lines folder; nulls written as explicit JSON null,
    non-ASCII text kept, timestamps to the microsecond."""
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines folder with a declared schema; a malformed line fails."""
    opts = {k: v for k, v in _JSON_OPTIONS.items() if k != "ignoreNullFields"}
    return spark.read.schema(schema).options(mode="FAILFAST", **opts).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder: header, UTF-8, quotes only where needed."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header and declared types; fields may hold
    commas, doubled quotes and line breaks."""
    return spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", **_CSV_OPTIONS).csv(path)


def write_text_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Overwrite a CSV folder that keeps any text: every field is quoted, so that white space,
    backslashes, carriage returns and line breaks survive.  Files stay small, as one with line
    breaks in its fields is read by a single task."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=rows_per_file,
        timestampFormat=ISO_MICROS + "XXX").csv(path)


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header; a field that equals a null token is null in every column.

    Fields are read as text first, so that no parser changes them; a value that does not
    fit its column's type fails the query.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    fields = spark.read.schema(text).options(multiLine="true", mode="FAILFAST", **_CSV_OPTIONS).csv(path)
    return fields.select(*[null_tokens_to_null(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_reviews_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Raw review JSON, read with an inferred schema, with the types that staging needs.

    Text stays as it is, whatever it looks like.  A column that is null in every row, or that no
    row has, is there as nulls.
    """
    found = spark.read.json(path)
    return found.select(*[(F.col(c) if c in found.columns else F.lit(None)).cast(t).alias(c)
                          for c, t in REVIEW_TYPES.items()])


def json_array_documents(df: DataFrame, bucket: list[str], fields: list[str],
                         salt_buckets: int = 16) -> DataFrame:
    """One JSON array document per bucket of rows.

    Rows render to JSON in parallel; each bucket is first split by a salt so
    that a bucket holding a large share of the rows is rendered by many
    tasks, and only the finished pieces are joined per bucket.
    """
    fields = [F.col(c) for c in fields]
    as_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false",
                                            "timestampFormat": ISO_MICROS + "XXX",
                                            "timestampNTZFormat": ISO_MICROS})
    keyed = df.select(*bucket, as_json.alias("_doc"),
                      F.pmod(F.xxhash64(*fields), F.lit(salt_buckets)).alias("_salt"))
    pieces = keyed.groupBy(*bucket, "_salt").agg(
        F.count(F.lit(1)).alias("_n"), F.concat_ws(",", F.collect_list("_doc")).alias("_piece"))
    return pieces.groupBy(*bucket).agg(
        F.sum("_n").cast("long").alias("n_records"),
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list("_piece")), F.lit("]")).alias("document"))


def land_raw_json(df: DataFrame, path: str) -> None:
    """Land records as raw JSON with every timestamp (at any depth) as
    ISO-8601 text."""
    cols = [iso_timestamps_everywhere(F.col(f.name), f.dataType).alias(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON with an inferred nested schema (timestamps inferred too)."""
    return (spark.read.option("inferTimestamp", "true")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path))
