"""Remove long byte strings that occur earlier in the corpus, by prefixes of growing length.

Whether a 100-byte string occurs earlier is asked for blocks of neighbouring starts at once.
All strings of a block have a core in common, and together they span its whole text.  Spark
ranks the blocks by both:

* a block whose whole text occurs earlier consists of repeated strings only;
* a block whose core occurs in no other text holds none, and drops out;
* the first block of each other text is split into narrower ones, whose core is longer.

The core grows from 25 bytes over 82 to the full 100, where a block is a single string.
The first blocks lie around the places where the hash of the next 25 bytes is the least of some
76 neighbours: equal strings of 100 bytes have the same such place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.frames import read_documents, stored

#: The length of a repeated string.
LENGTH = 100
#: Starts in a block, round by round; each width divides the one before.
WIDTHS = (76, 19, 1)
_BASE = 0x9E3779B97F4A7C15
#: An odd 64-bit number for each byte.
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of ``base``, modulo 2**64."""
    values = np.full(1 << bits, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


class TextRanks:
    """64-bit hashes of any substrings of one text, from sums over its prefixes."""

    def __init__(self, text: str):
        raw = np.frombuffer(text.encode(), np.uint8)
        self.size, bits = len(raw), len(raw).bit_length()
        self.up = _powers(_BASE, bits)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_BYTES[raw] * _powers(pow(_BASE, -1, 1 << 64), bits)[:self.size], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.up[start]
        value = (value ^ value >> np.uint64(32)) * np.uint64(_BASE)
        return value ^ value >> np.uint64(29)

    def first_blocks(self) -> np.ndarray:
        """Starts of the widest blocks, one for each sampled place; they may begin before the text."""
        width = WIDTHS[0]
        if self.size < LENGTH:
            return np.empty(0, np.int64)
        at = np.arange(self.size - LENGTH + width)
        ranks = self.of(at, at + LENGTH - width + 1)
        edge = np.zeros(width - 1, np.uint64)
        windows = np.concatenate([edge, _least(ranks, width), edge])
        # The greatest among the least values of all windows around a place.
        return np.flatnonzero(ranks == ~_least(~windows, width)) - width + 1

    def narrower(self, at: np.ndarray, width: int, new_width: int) -> np.ndarray:
        """Starts of the blocks that those at ``at`` split into, without those that hold no string."""
        parts = np.unique(at[:, None] + np.arange(0, width, new_width))
        return parts[(parts > -new_width) & (parts <= self.size - LENGTH)]

    def blocks(self, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the core and of the whole text of each block."""
        start, end = np.maximum(at, 0), np.minimum(at + width + LENGTH - 1, self.size)
        # Blocks that the text's ends cut off only equal those cut off alike.
        cut = ((start - at) * 1024 + end - start).astype(np.uint64) * np.uint64(_BASE)
        return self.of(at + width - 1, at + LENGTH), self.of(start, end) ^ cut


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window, from windows of doubling width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def _ranked_blocks(docs: DataFrame, width: int, old_width: int | None) -> DataFrame:
    """``doc``, ``at``, ``core`` and ``whole`` of the first blocks of each text, or of those that
    its blocks in ``starts`` split into."""
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows, found = batch.iloc[k:k + 500], []
                for i, text in enumerate(rows["text"]):
                    ranks = TextRanks(text)
                    at = ranks.first_blocks() if old_width is None else ranks.narrower(
                        rows["starts"].iat[i], old_width, width)
                    core, whole = ranks.blocks(at, width)
                    found.append((at, core.view(np.int64), whole.view(np.int64)))
                at, core, whole = (np.concatenate(c) for c in zip(*found))
                doc = np.repeat(rows["doc"].to_numpy(), [len(f[0]) for f in found])
                yield pd.DataFrame({"doc": doc, "at": at, "core": core, "whole": whole})

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInPandas(rank, f"doc {kind}, at int, core long, whole long")


def repeated_blocks(docs: DataFrame) -> DataFrame:
    """``doc``, ``at`` and ``width``: blocks of starts of 100-byte strings of ``docs`` (``doc``,
    ``text``) that also start earlier, in a smaller document or before in the same one."""
    repeats, source, old_width = [], docs, None
    for width in WIDTHS:
        blocks = stored(_ranked_blocks(source, width, old_width), "ranked-blocks")
        texts = blocks.groupBy("whole").agg(
            F.min(F.struct("doc", "at")).alias("first"), F.min("core").alias("core"), F.count("*").alias("n"))
        # Written before the join, so that adaptive execution can split a text held by many blocks.
        shared = stored(texts.where("n > 1").select("whole", "first"), "shared-texts")
        repeats.append(stored(
            blocks.join(shared, "whole").where(F.struct("doc", "at") > F.col("first"))
            .select("doc", "at", F.lit(width).alias("width")), "repeated-blocks"))
        if width > 1:
            cores = stored(blocks.groupBy("core").agg(F.min("whole").alias("a"), F.max("whole").alias("b"))
                           .where("a < b").select("core"), "shared-cores")
            open_blocks = stored(texts.join(cores, "core", "left_semi").select("first.*"), "open-blocks")
            source = docs.join(open_blocks.groupBy("doc").agg(F.collect_list("at").alias("starts")), "doc")
            old_width = width
    return reduce(DataFrame.unionByName, repeats)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    Removes every byte covered by a 100-byte string that also starts earlier in the corpus,
    as UTF-8 bytes; matches never cross documents.  A null text is empty.  Ids have to be
    unique; rows without an id are returned whole.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    blocks = (repeated_blocks(docs.where("doc is not null")).groupBy("doc")
              .agg(F.collect_list("at").alias("starts"), F.collect_list("width").alias("widths")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, text, at, width in zip(rows["doc"], rows["text"], rows["starts"], rows["widths"]):
                raw = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                if at is not None:
                    np.add.at(edge, np.maximum(at, 0), 1)
                    np.add.at(edge, np.minimum(at + width + LENGTH - 1, len(raw)), -1)
                gone = edge.cumsum()[:-1] > 0
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                out.append((doc, len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return docs.join(blocks, "doc", "left").mapInPandas(
        cut, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    ).withColumnRenamed("doc", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats earlier text, and a digest of the rest."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
