"""Streaming jobs over landed review records.

Each job reads the landed records as a file stream with a checkpoint and
runs every available micro-batch (``availableNow``), so a stopped job resumes
from its checkpoint.  Aggregates live in Spark's state store and are merged
into a published table after every micro-batch, of which only the parts with
updated keys are rewritten; a micro-batch that was published is final, so
replaying it after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.sentiment import contradiction, sentiment
from ratewise.functions.times import parse_iso_utc
from ratewise.sources.store import TableStore

FIRST_REVIEW_COLUMNS = ["reviewId", "app_id", "score", "content", "at", "landed_at", "seq"]
BURST_GAP = "1 hour"
ALERT_COLUMNS = ["seq", "reviewId", "app_id", "score", "sentiment", "content"]


def _source(spark: SparkSession, path: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- first arrival


def first_reviews_batch(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Emit the review ids of this micro-batch not emitted by earlier ones.

    Inside the batch the row with the smallest seq wins; ids emitted by
    earlier batches are removed with an anti-join against the published
    output.  A replayed batch that already published its delta writes
    nothing again, so every review id is emitted once.
    """
    run = f"{batch_id:012d}"
    first = (batch.where(F.col("reviewId").isNotNull()).groupBy("reviewId")
             .agg(F.min(F.struct("seq", *[c for c in FIRST_REVIEW_COLUMNS if c not in ("seq", "reviewId")]))
                  .alias("_r"))
             .select("reviewId", *[F.col(f"_r.{c}").alias(c) for c in FIRST_REVIEW_COLUMNS
                                   if c != "reviewId"]))
    earlier = store.read_deltas(table, exclude=run)
    if earlier is not None:
        first = first.join(earlier.select("reviewId"), "reviewId", "left_anti")
    store.put_delta(table, run, first.select(*FIRST_REVIEW_COLUMNS))


def stream_first_reviews(spark: SparkSession, source: str, schema: T.StructType, store: TableStore,
                         checkpoint: str, table: str = "first_reviews",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = _source(spark, source, schema, max_files_per_trigger).select(*FIRST_REVIEW_COLUMNS)
    _run(stream.writeStream.foreachBatch(
        lambda df, bid: first_reviews_batch(store, table, df, bid)), checkpoint)
    return store.read(table)


# ---------------------------------------------------------------- running aggregates


def _hashed_part(key: str, parts: int = 16) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")


def _merge_batch(store: TableStore, table: str, batch_id: int, updates: DataFrame, part: Column,
                 merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge a micro-batch into the parts of ``table`` that it touches, once."""
    if not store.merge_parts(table, f"{batch_id:012d}", updates, part, merge):
        # Published before a failure; Spark's state of this batch is only kept if all of it is read.
        updates.write.format("noop").mode("overwrite").save()


def _replace_by_key(store: TableStore, table: str, batch_id: int, updates: DataFrame,
                    keys: list[str], part: Column) -> None:
    """Replace the stored rows of updated keys."""
    _merge_batch(store, table, batch_id, updates, part, lambda stored, new: stored.join(
        new.select(*keys), keys, "left_anti").unionByName(new))


def stream_app_kpis(spark: SparkSession, source: str, schema: T.StructType, store: TableStore,
                    checkpoint: str, table: str = "app_kpis",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-app KPIs kept current as landings arrive (update mode)."""
    t = parse_iso_utc("at")
    agg = (_source(spark, source, schema, max_files_per_trigger)
           .where(F.col("app_id").isNotNull())
           .select("app_id", "reviewId", "score", "thumbsUpCount", t.alias("_t"))
           .groupBy("app_id").agg(
               F.count("reviewId").alias("total_reviews"),
               F.sum("score").alias("_score_sum"), F.count("score").alias("_score_n"),
               F.min("score").alias("min_score"), F.max("score").alias("max_score"),
               F.sum("thumbsUpCount").alias("_thumbs"),
               F.min("_t").alias("first_review_date"), F.max("_t").alias("last_review_date")))

    def merge(df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            "app_id", F.col("total_reviews").cast("long").alias("total_reviews"),
            (F.col("_score_sum") / F.when(F.col("_score_n") > 0, F.col("_score_n"))).alias("avg_score"),
            F.col("min_score").cast("int").alias("min_score"),
            F.col("max_score").cast("int").alias("max_score"),
            F.coalesce(F.col("_thumbs"), F.lit(0)).cast("long").alias("total_thumbs_up"),
            "first_review_date", "last_review_date")
        _replace_by_key(store, table, batch_id, rows, ["app_id"], _hashed_part("app_id"))

    _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return store.read(table)


def stream_daily_app_counts(spark: SparkSession, source: str, schema: T.StructType,
                            store: TableStore, checkpoint: str, table: str = "daily_app_counts",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per app and UTC day counts; no watermark, so late rows still count."""
    d = F.to_date(parse_iso_utc("at"))
    agg = (_source(spark, source, schema, max_files_per_trigger)
           .select("app_id", "reviewId", "score", d.alias("date"))
           .where(F.col("app_id").isNotNull() & F.col("date").isNotNull())
           .groupBy("app_id", "date").agg(
               F.count("reviewId").alias("daily_reviews"),
               F.sum("score").alias("_s"), F.count("score").alias("_n")))

    def merge(df: DataFrame, batch_id: int) -> None:
        rows = df.select("app_id", "date", F.col("daily_reviews").cast("long").alias("daily_reviews"),
                         (F.col("_s") / F.when(F.col("_n") > 0, F.col("_n"))).alias("daily_avg_score"))
        # Landings bring reviews of few months, apart from late ones.
        _replace_by_key(store, table, batch_id, rows, ["app_id", "date"], F.date_format("date", "yyyy-MM"))

    _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return store.read(table)


# ---------------------------------------------------------------- bursts of complaints


def join_bursts(bursts: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Join bursts of an app that overlap or follow each other within ``gap``.

    Joining in any order and grouping gives the same bursts, so stored ones can take in new
    complaints without a look at the single complaints behind them.
    """
    in_time = Window.partitionBy("app_id").orderBy("first_at", "last_at")
    so_far = F.max("last_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_at") > so_far + F.expr(f"interval {gap}"), F.lit(True))
    return (bursts.withColumn("starts", starts.cast("int"))
            .withColumn("burst", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("app_id", "burst")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                 F.sum("complaints").alias("complaints")).drop("burst"))


def stream_complaint_bursts(spark: SparkSession, source: str, schema: T.StructType, store: TableStore,
                            checkpoint: str, table: str = "complaint_bursts",
                            max_files_per_trigger: int | None = None, low: int = 2) -> DataFrame:
    """Per app, runs of low ratings with at most ``BURST_GAP`` between neighbours.

    Late complaints count too and may join stored bursts.  A row that is stored twice (same
    ``seq``) counts once; for that, Spark's state keeps the ``seq`` of every complaint.
    """
    complaints = (_source(spark, source, schema, max_files_per_trigger)
                  .where(F.col("score") <= low).select("seq", "app_id", parse_iso_utc("at").alias("at"))
                  .where("app_id is not null and at is not null").dropDuplicates(["seq"]))

    def merge(df: DataFrame, batch_id: int) -> None:
        # Complaints of one clock hour always belong together, so a hot app is reduced to its hours
        # before its rows meet in one task.
        hours = (df.groupBy("app_id", F.date_trunc("hour", "at").alias("hour"))
                 .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"),
                      F.count(F.lit(1)).alias("complaints")).drop("hour"))
        _merge_batch(store, table, batch_id, join_bursts(hours), _hashed_part("app_id"),
                     lambda stored, new: join_bursts(stored.unionByName(new)))

    _run(complaints.writeStream.foreachBatch(merge), checkpoint)
    return store.read(table)


# ---------------------------------------------------------------- alerts


def stream_contradiction_alerts(spark: SparkSession, source: str, schema: T.StructType,
                                out_path: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert per landed row whose sentiment contradicts its score.

    Stateless; the parquet file sink commits each micro-batch once.
    """
    alerts = (_source(spark, source, schema, max_files_per_trigger)
              .withColumn("sentiment", sentiment("content"))
              .where(contradiction(F.col("sentiment"), F.col("score")))
              .select(*ALERT_COLUMNS))
    _run(alerts.writeStream.format("parquet").option("path", out_path).outputMode("append"),
         checkpoint)
    return spark.read.schema(alerts.schema).parquet(out_path)


def _as_glob(path: str) -> str:
    """The path as a one-match glob pattern.

    A file stream over a plain path treats that path as the partition root,
    which must be a folder; a glob lets a single file (or a folder) be the
    source.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
