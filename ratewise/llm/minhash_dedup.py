"""Groups of near-duplicate documents, found with a multi-index join of MinHash signatures.

1. Every distinct shingle set gets a signature of 128 one-byte minimum hashes.
2. The signature is split into 16 chunks.  By the pigeonhole principle, two signatures that
   differ in at most 31 places have a chunk with at most one difference, so a chunk is
   entered once for each place left out and such pairs always share an entry.  A pair of
   sets at similarity 0.8 shares one with probability 0.99999.
3. Documents that share entries form families.  Each family is compared with its most
   central member, which links most of it in one linear pass; what stays unlinked is
   compared with the whole family in blocks of bounded size.  All links are confirmed on
   full shingle sets, and no pair of a family is left out.

Large groups are never gathered in one task and never expanded into pairs of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ratewise.llm.bit_filter import BitFilter
from ratewise.llm.components import connected_components
from ratewise.llm.frames import read_documents, stored
from ratewise.llm.shingles import shingle_set

PLACES, CHUNK = 128, 8
#: Shingles on either side of one block comparison, about.
BLOCK_SHINGLES = 1_000_000

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, PLACES, np.uint32) * 2 + 1


def signature(shingles: np.ndarray) -> bytes:
    """The low-order bits of the minimum hash under each of 128 permutations."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 4096):
        hashed = values[i:i + 4096, None] * _MULTIPLIERS
        least = np.minimum(least, hashed.min(axis=0))
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


def index_entries(signatures: list[bytes]) -> np.ndarray:
    """For each signature, every chunk with each one of its places left out."""
    chunks = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1, 1, CHUNK)
    entries = np.repeat(chunks, CHUNK, axis=2)
    # The place left out holds the number of the chunk and of the place instead.
    place = np.arange(CHUNK)
    entries[:, :, place, place] = np.arange(PLACES).reshape(-1, CHUNK)
    return entries.reshape(len(signatures), -1).view(np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked where their sets of ``shingle_words``-word shingles share at least
    ``min_percent`` percent of their union; ``component_id`` is the smallest id reachable
    over links, and ``kept`` is true for the document that bears it.

    A text without words (or null) is linked with nothing.  Rows that repeat an id count as
    one document.  A row without an id is kept and has no component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc"].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_set(t, shingle_words) for t in rows["text"]]
            yield pd.DataFrame({
                "doc": rows["doc"], "n_shingles": [len(s) for s in sets],
                "same": [xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [signature(s) if len(s) else None for s in sets]})

    signed = stored(docs.mapInPandas(
        sign, f"doc {id_type}, n_shingles long, same binary, signature binary"), "signatures")
    # From here on, equal sets count once, under the smallest id.
    sets = stored(signed.where("doc is not null and signature is not null").groupBy("same")
                  .agg(F.min("doc").alias("first"), F.first("signature").alias("signature"))
                  .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))), "sets")

    families = _families(sets, id_type)
    links = _confirmed_links(docs, families, id_type, shingle_words, min_percent)
    repeated = signed.where("doc is not null").groupBy("doc").count().where("count > 1")
    links = links.union(signed.join(repeated, "doc").join(sets, "same").select("doc", "first"))
    components = connected_components(links)

    label = (sets.join(components, F.col("first") == F.col("node"), "left")
             .select("same", F.coalesce("component", "first").alias("component")))
    return (signed.join(label, "same", "left")
            .withColumn("component_id", F.coalesce("component", "doc"))
            .select(F.col("doc").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept")))


def _families(sets: DataFrame, id_type: str) -> DataFrame:
    """``doc``, its ``family`` and the family's most ``central`` member, for documents that
    share index entries."""
    def entries(known: BitFilter | None = None) -> DataFrame:
        def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for i in range(0, len(rows), 1000):
                    part = rows.iloc[i:i + 1000]
                    out = pd.DataFrame({"doc": part["first"].repeat(PLACES),
                                        "entry": index_entries(list(part["signature"])).ravel()})
                    yield out[known.may_hold(out["entry"].to_numpy())] if known else out

        return sets.select("first", "signature").mapInPandas(enter, f"doc {id_type}, entry long")

    shared = stored(entries().groupBy("entry")
                    .agg(F.count("*").alias("size"), F.min("doc").alias("hub"))
                    .where("size > 1"), "shared-entries")
    meetings = stored(entries(BitFilter(shared, "entry")).join(shared, "entry").groupBy("doc", "hub")
                      .agg(F.sum("size").alias("weight")), "meetings")
    members = (connected_components(meetings.select("doc", "hub"))
               .join(meetings.groupBy(F.col("doc").alias("node")).agg(F.sum("weight").alias("weight")),
                     "node"))
    central = members.groupBy("component").agg(
        F.max(F.struct("weight", "node"))["node"].alias("central"))
    return members.join(central, "component").select(
        F.col("node").alias("doc"), F.col("component").alias("family"), "central")


def _similar(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    if 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= min_percent * (len(a) + len(b) - both)


def _confirmed_links(docs: DataFrame, families: DataFrame, id_type: str, shingle_words: int,
                     min_percent: int) -> DataFrame:
    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_set(t, shingle_words) for t in rows.pop("text")]
            yield rows.assign(size=[len(s) for s in sets], shingles=[s.tobytes() for s in sets])

    families = stored(families.withColumn("hash", F.xxhash64("doc")), "family-members")
    chosen = BitFilter(families, "hash").column(F.xxhash64("doc"))
    members = stored(
        docs.where(chosen).join(families, "doc").select("doc", "family", "central", "text").mapInPandas(
            read_sets, f"doc {id_type}, family {id_type}, central {id_type}, size long, "
                       "shingles binary"), "families")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            linked = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), min_percent)
                      for a, b in zip(rows.pop("shingles"), rows.pop("central_shingles"))]
            yield rows.assign(linked=linked)

    middle = members.where("doc = central").select("family", F.col("shingles").alias("central_shingles"))
    star = stored(members.join(middle, "family").select(
        "doc", "family", "central", "size", "shingles", "central_shingles").mapInPandas(
        compare, f"doc {id_type}, family {id_type}, central {id_type}, size long, linked boolean"),
        "central-links")

    # Families with unlinked members, cut into blocks: each unlinked set meets each member.
    open_families = (star.groupBy("family").agg(
        F.count("*").alias("n"), F.sum("size").alias("all_size"),
        F.sum(F.when(~F.col("linked"), F.col("size"))).alias("open_size"))
        .where("n > 2 and open_size > 0")
        .select("family", F.ceil(F.col("all_size") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                F.ceil(F.col("open_size") / BLOCK_SHINGLES).cast("int").alias("parts")))
    rows = (members.join(star.select("doc", "linked").distinct(), "doc").join(open_families, "family")
            .withColumn("dealt", F.xxhash64("doc")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block, part = F.pmod("dealt", "blocks").cast("int"), F.pmod("dealt", "parts").cast("int")
    meet = (rows.select("family", block.alias("block"), every("parts").alias("part"),
                        "doc", "shingles", F.lit(False).alias("open"))
            .union(rows.where("not linked").select(
                "family", every("blocks").alias("block"), part.alias("part"),
                "doc", "shingles", F.lit(True).alias("open"))))
    rest = meet.groupBy("family", "block", "part").applyInPandas(
        lambda group: _links_in_block(group, min_percent), f"doc {id_type}, other {id_type}")
    return star.where("linked").select("doc", "central").union(rest)


def _links_in_block(group: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Links between open sets and members, without those that follow from earlier ones."""
    members, unlinked = group[~group["open"]], group[group["open"]]
    if members.empty:  # Few long sets leave some blocks without a member.
        return pd.DataFrame(columns=["doc", "other"])
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    names, found, root = members["doc"].to_numpy(), [], np.arange(len(sets))
    for doc, own in zip(unlinked["doc"], unlinked["shingles"]):
        own = np.frombuffer(own, np.uint64)
        start, end = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
        runs = end - start
        hits = np.repeat(end - runs.cumsum(), runs) + np.arange(runs.sum())
        both = np.bincount(owner[hits], minlength=len(sets))
        near = np.flatnonzero(100 * both >= min_percent * (sizes + len(own) - both))
        roots, first = np.unique(root[near], return_index=True)
        found += [(doc, names[i]) for i in near[first] if names[i] != doc]
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return pd.DataFrame(found, columns=["doc", "other"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of documents that share most of its word pairs."""
    return near_duplicates(read_documents(spark, folder), shingle_words=2)
