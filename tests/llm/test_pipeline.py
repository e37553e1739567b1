"""The whole corpus pipeline on documents with planted cases and odd rows."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm import byte_bpe
from ratewise.llm.vocabulary import ENGLISH_RANKS, read_ranks, tokenizer_file


def test_each_stage_takes_out_what_it_should(spark, data_dir, scratch):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    item = max((r["text"] for r in benchmark.where("text is not null").collect()), key=len)
    english = " ".join(r["text"] for r in documents.where("lang = 'en' and text is not null").limit(20).collect())
    known, rng = sorted({w for w in english.lower().split() if w.isalpha()}), np.random.default_rng(5)
    prose = lambda: " ".join(rng.choice(known, 80))  # made-up texts of known words

    base, line, first, second, unnamed, twice = (prose() for _ in range(6))
    planted = [
        (900001, base), (900002, base + " more"),  # near copies
        (900003, f"{line}\n{first}"), (900004, f"{line}\n{second}"),  # a shared line
        (900005, f"{prose()} {item} {prose()}"),  # a benchmark passage
        (900006, None), (900007, ""), (900008, "12 ²!"),  # no language
        (None, unnamed), (900009, twice), (900009, twice)]
    made = spark.createDataFrame(planted, "doc_id long, text string")
    # The extra columns bear the names of results.
    (documents.unionByName(made, allowMissingColumns=True)
     .withColumns({"kept": F.lit("x"), "score": F.lit("y"), "n_lines": F.lit("z")})
     .write.parquet(f"{scratch}/documents.parquet"))
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")

    tokens = corpus_pipeline.run(spark, scratch)
    decode = byte_bpe.decoder(read_ranks(tokenizer_file(ENGLISH_RANKS)))
    rows = tokens.where("doc_id is null or doc_id > 900000").select("doc_id", decode("token_ids").alias("text")).collect()
    assert sorted(((r["doc_id"] or 0, bytes(r["text"]).decode()) for r in rows)) == sorted([
        (0, unnamed), (900001, base), (900003, f"{line}\n{first}"), (900004, second),
        (900009, twice), (900009, twice)])


def test_no_documents_give_no_tokens(spark, data_dir, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
