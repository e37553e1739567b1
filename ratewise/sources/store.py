"""Published tables in a shared folder, without a table format.

A table is a set of parquet folders under ``<root>/<name>/``.  A write lands
in a folder of its own and becomes visible only when a row naming it is
appended to the JSON manifest ``<root>/_manifest`` after the write
succeeded, so readers never see a half-written version and a failed job
leaves the published state untouched.  Three layouts are offered:

* snapshots: each ``publish`` writes a whole new version; readers take the
  latest published one;
* deltas: each ``put_delta`` writes the rows of one run into the run's own
  folder (overwriting a partial earlier attempt of the same run); readers see
  the union of all published runs;
* parts: a table is split by a column expression, and each ``put_parts``
  replaces the parts that its rows belong to; readers see the latest
  published version of every part, and untouched parts are never rewritten.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.DoubleType()),
    T.StructField("parts", T.ArrayType(T.StringType())),
    T.StructField("columns", T.StringType()),
])
PART = "_part"


class TableStore:
    """Versioned tables under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self._known: list | None = None

    def _entries(self, table: str):
        """Published entries of ``table``, oldest first.

        The manifest is read once per store object; later publishes through
        this object are mirrored in memory, so runs of one job do not re-read
        it.
        """
        if self._known is None:
            self._known = self._load()
        return [e for e in self._known if e["table"] == table]

    def _load(self) -> list:
        try:
            m = self.spark.read.schema(_MANIFEST_SCHEMA).json(self.manifest_path)
        except Exception as exc:  # the manifest does not exist before the first publish
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise
        # One row per publish, not per data row.
        return [r.asDict() for r in m.orderBy("published_at").collect()]

    def _record(self, table: str, kind: str, version: str, path: str,
                parts: list[str] | None = None, columns: str | None = None) -> None:
        row = (table, kind, version, path, time.time(), parts, columns)
        entry = self.spark.createDataFrame([row], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.manifest_path)
        if self._known is not None:
            self._known.append(dict(zip(_MANIFEST_SCHEMA.names, row)))

    def exists(self, table: str) -> bool:
        return bool(self._entries(table))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Write a new full version of ``table`` and publish it."""
        entries = self._entries(table)
        version = f"{len(entries) + 1:06d}"
        path = f"{self.root}/{table}/v-{version}"
        df.write.mode("overwrite").parquet(path)
        self._record(table, "snapshot", version, path)
        return self.spark.read.parquet(path)

    def read(self, table: str) -> DataFrame | None:
        """The published state of ``table``: the latest snapshot, the latest
        version of all parts, or the union of all published deltas."""
        entries = self._entries(table)
        if not entries:
            return None
        if entries[-1]["kind"] == "parts":
            return self.read_parts(table)
        if entries[-1]["kind"] == "snapshot":
            return self.spark.read.parquet(entries[-1]["path"])
        paths = sorted({e["path"] for e in entries})
        return self.spark.read.parquet(*paths)

    def read_deltas(self, table: str, exclude: str | None = None) -> DataFrame | None:
        """Union of the published deltas of ``table``, leaving out run ``exclude``."""
        paths = sorted({e["path"] for e in self._entries(table)
                        if e["kind"] == "delta" and e["version"] != exclude})
        return self.spark.read.parquet(*paths) if paths else None

    def has_delta(self, table: str, run: str) -> bool:
        return any(e["kind"] == "delta" and e["version"] == run for e in self._entries(table))

    def put_delta(self, table: str, run: str, df: DataFrame) -> bool:
        """Write the rows of one run and publish them.

        A run that is already published is final and is not written again,
        so rerunning it changes nothing; an unpublished earlier attempt (a
        crash before publishing) is overwritten.  Returns whether it wrote.
        """
        if self.has_delta(table, run):
            return False
        path = f"{self.root}/{table}/run-{run}"
        df.write.mode("overwrite").parquet(path)
        self._record(table, "delta", run, path)
        return True

    def has_parts(self, table: str, run: str) -> bool:
        """Whether ``run`` has published its parts of ``table``."""
        return any(e["kind"] == "parts" and e["version"] == run for e in self._entries(table))

    def read_parts(self, table: str, parts: list[str] | None = None) -> DataFrame | None:
        """The latest version of the given parts (of all if None); None before the first run."""
        entries = [e for e in self._entries(table) if e["kind"] == "parts"]
        if not entries:
            return None
        latest = {part: f"{e['path']}/{PART}={part}" for e in entries for part in e["parts"]}
        paths = [path for part, path in latest.items() if parts is None or part in parts]
        columns = T.StructType.fromJson(json.loads(entries[-1]["columns"]))
        if not paths:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*paths)

    def put_parts(self, table: str, run: str, rows: DataFrame, part: Column) -> bool:
        """Publish ``rows`` in place of all parts of ``table`` that they belong to.

        ``part`` gives a row's part as text that can be a folder's name; there
        should be few enough parts to list them.  Parts without a row in
        ``rows`` stay as they are.  As with deltas, a published run is final.
        """
        if self.has_parts(table, run):
            return False
        path = f"{self.root}/{table}/run-{run}"
        # Rebalancing gives each part few files, and splits a part that is too large for one task.
        (rows.withColumn(PART, part).hint("rebalance", PART)
         .write.mode("overwrite").partitionBy(PART).parquet(path))
        written = self.spark.read.schema(f"{PART} string").parquet(path).distinct().collect()
        self._record(table, "parts", run, path, sorted(r[0] for r in written), rows.schema.json())
        return True

    def merge_parts(self, table: str, run: str, updates: DataFrame, part: Column,
                    merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Publish ``merge(stored rows, updates)`` for the parts that ``updates`` belong to.

        ``merge`` must leave every row in its part, and no touched part without rows.
        """
        if self.has_parts(table, run):
            return False
        updates = updates.persist()
        touched = [r[0] for r in updates.select(part).distinct().collect()]
        stored = self.read_parts(table, touched)
        self.put_parts(table, run, updates if stored is None else merge(stored, updates), part)
        updates.unpersist()
        return True
