"""Clean documents line by line, then reject those that lose too much text.

A line fails if it reads as navigation, as boilerplate of web pages, as a fragment without
a sentence's end, or if more than every tenth word brings a markup sign.  Built from Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.frames import read_documents

SPACE = r"[\x20\x09-\x0D]"
#: The end of a sentence, with closing quotes or brackets; the line itself may break off later.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*(?:\s|$)"
#: Rows of links or cells.
NAVIGATION = r"(?:\s[|»›>•·]\s.*){2}|(?i)^\s*(?:home|menu|login|sign in|next|previous|share|read more|skip to content)\W*$"
BOILERPLATE = (r"(?i)\b(?:cookies? (?:policy|settings)|privacy policy|terms of (?:use|service)|"
               r"all rights reserved|enable javascript|subscribe to our|click here|lorem ipsum)\b")


def line_passes(line: Column) -> Column:
    signs, words = F.regexp_count(line, F.lit("[#*$%&|<>]")), F.regexp_count(line, F.lit(f"{SPACE}+")) + 1
    return (10 * signs <= words) & line.rlike(SENTENCE_END) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE)


def clean_lines(docs: DataFrame, text_col: str = "text", min_left: float = 0.5) -> DataFrame:
    """Add measures of each text, ``clean_text`` and the verdict ``kept`` to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` count
    words, characters in them, markup signs, lines equal to an earlier one, and words in
    three-word runs that occur twice or more.  ``base_failed`` marks texts of under 50 words
    or with over half of the words in repeated runs.  A text is kept unless it base-failed
    or its clean lines hold less than ``min_left`` of its characters.

    A null text counts as empty and base-fails.  Input columns named like a result column
    are replaced.
    """
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
               "base_failed", "clean_text", "kept"]
    docs = (docs.drop(*results)
            .withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
            .withColumn("__words", F.filter(F.split("__text", f"{SPACE}+"), lambda w: w != ""))
            .withColumn("__lines", F.filter(F.split("__text", "\n"), lambda x: x.rlike(f"[^{SPACE[1:]}"))))
    word = lambda i: F.get("__words", i)
    n_words, n_runs = F.size("__words"), F.size("__runs")
    runs = F.transform(F.slice("__words", 1, F.greatest(n_words - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, word(i + 1), word(i + 2)).alias("run"), i.alias("at")))
    # In sorted order, equal runs are neighbours.
    docs = docs.withColumn("__runs", F.array_sort(runs))
    repeated = F.flatten(F.zip_with(
        F.slice("__runs", 1, F.greatest(n_runs - 1, F.lit(0))),
        F.slice("__runs", 2, F.greatest(n_runs - 1, F.lit(0))),
        lambda a, b: F.when(a["run"] == b["run"], F.array(
            *[x["at"] + k for x in (a, b) for k in range(3)])).otherwise(F.array().cast("array<int>"))))
    clean = F.filter("__lines", line_passes)
    docs = (docs.withColumn("n_words", n_words.cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("__words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count("__text", F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
            .withColumn("n_repeat_words", F.size(F.array_distinct(repeated)).cast("long"))
            .withColumn("clean_text", F.array_join(clean, "\n")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed")
                        & (F.char_length("clean_text") >= min_left * F.char_length("__text")))
            .drop("__text", "__words", "__lines", "__runs"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: measures of its text and whether it is worth keeping."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
