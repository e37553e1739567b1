"""Find benchmark items inside documents.

Every stretch of a document that is as long as an item gets a SimHash over its word
shingles, unless it holds too few of the items' shingles to match any of them.  The
64-bit fingerprints are cut into 8 blocks: two fingerprints within ``RADIUS`` bits differ
in at most ``RADIUS // 8`` bits of some block.  An index tells for each value of a block
which items are that near, so the 8 blocks of a stretch name every item within the radius.
What they name is confirmed by the exact weighted similarity of the shingles.

The items are taken in blocks of bounded size, and every block meets all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.frames import read_documents
from ratewise.llm.shingles import shingle_hashes, word_hashes

#: Similar stretches (0.8 and more) differ in about 10 of 64 bits; 23 is over four deviations.
RADIUS = 23
ITEMS_AT_ONCE = 20_000


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingles; repeated shingles weigh as often as they occur."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(*shingles.shape, 8), axis=-1)
    votes = 2 * bits.reshape(*shingles.shape, 64).sum(axis=-2, dtype=np.int64)
    return np.packbits(votes > shingles.shape[-1], axis=-1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of the shingles of both, each counted as often as it occurs."""
    (a, n), (b, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.minimum(n[i], m[j]).sum()
    return both / (n.sum() + m.sum() - both)


#: Bits in which two values of a block differ.
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class FingerprintIndex:
    """Fingerprints by the values that each of their 8 blocks is near to."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        # A bit per fingerprint, by block and value.
        self.near = np.packbits((_APART[:, prints] <= RADIUS // 8).transpose(2, 0, 1), axis=-1)

    def within_radius(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a wanted and a known fingerprint that differ in at most ``RADIUS`` bits."""
        named = np.bitwise_or.reduce(self.near[np.arange(8), wanted], axis=1)
        row, known = np.nonzero(np.unpackbits(named, axis=-1, count=len(self.prints)))
        close = np.bitwise_count(wanted[row] ^ self.prints[known]).sum(axis=1) <= RADIUS
        return row[close], known[close]


class ItemIndex:
    """The items of one block, by their length in words."""

    def __init__(self, items: list[tuple[object, str | None]], size: int, threshold: float):
        self.size, self.threshold = size, threshold
        by_length: dict[int, list] = defaultdict(list)
        for name, text in items:
            if len(words := word_hashes(text, punctuation=False)):
                by_length[len(words)].append((name, shingle_hashes(words, size)))
        self.lengths = {n: (names, sets, FingerprintIndex(fingerprints(np.array(sets))))
                        for n, group in by_length.items() for names, sets in [zip(*group)]}
        known = [s for _, sets, _ in self.lengths.values() for s in sets]
        self.known = np.unique(np.concatenate(known)) if known else np.empty(0, np.uint64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known >> np.uint64(42)] = True

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Which of the shingles occur in any item."""
        maybe = np.flatnonzero(self.maybe[shingles >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        held = np.zeros(len(shingles), bool)
        held[maybe[self.known[at] == shingles[maybe]]] = True
        return held

    def matches(self, text: str | None) -> dict[object, tuple[float, int]]:
        """For each item found: its best similarity, and the word where that stretch starts."""
        words = word_hashes(text, punctuation=False)
        usual = shingle_hashes(words, self.size)
        usual_held = self.holds(usual)
        n_held = usual_held.sum()
        best: dict[object, tuple[float, int]] = {}
        for length, (names, sets, prints) in self.lengths.items():
            shingles, known = usual, usual_held
            if length < min(self.size, len(words)):  # such items are compared whole
                shingles = shingle_hashes(words, length)
                known = self.holds(shingles)
            elif n_held < self.threshold * len(sets[0]) - 1e-9:
                continue
            width = min(len(shingles), len(sets[0]))
            if not width:
                continue
            held = np.concatenate([[0], known.cumsum()])
            starts = np.flatnonzero(held[width:] - held[:-width] >= self.threshold * len(sets[0]) - 1e-9)
            for i in range(0, len(starts), 500):
                at = starts[i:i + 500]
                stretches = shingles[at[:, None] + np.arange(width)]
                for k, item in zip(*prints.within_radius(fingerprints(stretches))):
                    score = weighted_similarity(stretches[k], sets[item])
                    if score >= self.threshold and score > best.get(names[item], (0,))[0]:
                        best[names[item]] = (float(score), int(at[k]))
        return best


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
               threshold: float = 0.8) -> DataFrame:
    """A row per document and item found in it: both ids, ``similarity`` and ``start_word``.

    An item is in a document that has a stretch of the item's length whose shingles are
    similar by at least ``threshold``.  Case and ASCII punctuation don't count.  Null or
    empty texts hold nothing and are found nowhere; of items that repeat an id, the most
    similar one is reported; documents that repeat an id are reported one by one.
    """
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = [x.schema[0].dataType.simpleString() for x in (docs, items)]
    schema = f"doc {kind[0]}, item {kind[1]}, similarity double, start_word long"
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        index = ItemIndex([tuple(r) for r in block.collect()], shingle_words, threshold)

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield pd.DataFrame(
                    [(doc, item, *where) for doc, text in zip(rows["doc"], rows["text"])
                     for item, where in index.matches(text).items()],
                    columns=["doc", "item", "similarity", "start_word"])

        part = docs.mapInPandas(search, schema)
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_items(read_documents(spark, folder), items)
