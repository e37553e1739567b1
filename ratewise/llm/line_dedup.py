"""Drop lines that repeat across documents.

Every document is exploded into normalised lines, each line is hashed, distinct
documents are counted per hash, and a line found in enough documents stays only in
the document with the smallest id.  What is left is put together by position.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.frames import read_documents

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: trimmed, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)),
                       string.ascii_uppercase, string.ascii_lowercase)


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text, positions):
        if positions is None or len(positions) == 0:
            return text
        gone = set(positions)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(t, p) for t, p in zip(texts, dropped)], dtype=object)


# So declared, the text is not put together again for each later use.
_without_lines = _without_lines.asNondeterministic()


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to every row of ``docs``.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents is dropped everywhere except in the smallest id holding it
    (there, all its copies stay).

    A null or empty text is one empty line.  A row without an id belongs to no document:
    its text stays whole.  Rows that repeat an id count as one document and are all
    returned.  Input columns named like a result column are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "kept_text")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("body"),
                     F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
             .withColumn("key", line_key(F.col("line")))
             .where(F.char_length("key") >= min_chars)
             # Two seeds make 128 bits, so that chance collisions stay out at any scale.
             .select("doc", "body", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (lines.groupBy("h1", "h2")
              .agg(F.count_distinct("doc").alias("docs"), F.min("doc").alias("owner"))
              .where(F.col("docs") >= min_docs).select("h1", "h2", "owner"))
    dropped = (lines.join(shared, ["h1", "h2"]).where(F.col("doc") != F.col("owner"))
               .groupBy(F.col("doc").alias("__doc"), F.col("body").alias("__body"))
               .agg(F.collect_set("pos").alias("__dropped")))
    return (docs.withColumn("__text", text)
            .join(dropped, (F.col(id_col) == F.col("__doc"))
                  & (F.xxhash64("__text") == F.col("__body")), "left")
            .withColumn("n_lines", F.size(F.split("__text", "\n", -1)).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.array_size("__dropped"), F.lit(0)).cast("long"))
            .withColumn("kept_text", _without_lines("__text", "__dropped"))
            .drop("__text", "__doc", "__body", "__dropped"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere, and a digest of the rest."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
