"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes (spark, docs, folder) with the columns of ``documents`` and returns what it
keeps; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import byte_bpe, decontaminate, language_id, line_dedup, minhash_dedup
from ratewise.llm.frames import stored
from ratewise.llm.vocabulary import ENGLISH_RANKS, read_ranks, tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; it replaces the label they came with."""
    found = language_id.identify_languages(docs, language_id.learn_from_documents(docs))
    return (found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5))
            .withColumn("lang", F.col("lang_pred")).select(COLUMNS))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each repeated line stays in one document; documents left without a word go."""
    return (line_dedup.drop_shared_lines(docs)
            .where(F.trim("kept_text", F.lit(line_dedup.WHITE_SPACE)) != "")
            .withColumn("text", F.col("kept_text"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    surplus = minhash_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = stored(decontaminate.find_items(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, packed as unsigned 32-bit integers."""
    ranks = read_ranks(tokenizer_file(ENGLISH_RANKS))
    return byte_bpe.encode_documents(docs, ranks).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", known_language),
    ("lines", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
