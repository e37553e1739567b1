"""Likely competitors: apps whose store descriptions have the most in common."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.review_reports import distinct_words
from ratewise.sources.store import TableStore

#: Apps that a task holds against all its others at once.
STRIP = 512


def _profiles(store: TableStore, listings: DataFrame) -> DataFrame:
    """Per current app the numbers (``words``) and ``weights`` of its description's words, and their ``total``.

    A word weighs as much as there are apps without it; words that all apps have are left out.
    """
    listings = listings.where(F.col("appId").isNotNull())
    newest = listings.groupBy(F.col("appId").alias("app")).agg(F.max("fetched_at").alias("newest"))
    words = store.publish("app_words", (
        listings.join(newest, (F.col("appId") == F.col("app")) & (F.col("fetched_at") == F.col("newest")))
        .select("app", F.explode(distinct_words("description")).alias("word")).distinct()))
    # Written once, so that a word keeps its number.
    vocabulary = store.publish("app_vocabulary", (
        words.groupBy("word").agg(F.count(F.lit(1)).alias("apps"))
        .crossJoin(F.broadcast(newest.agg(F.count(F.lit(1)).alias("all_apps"))))
        .select("word", F.monotonically_increasing_id().alias("number"), (F.col("all_apps") - F.col("apps")).alias("weight"))
        .where("weight > 0")))
    return store.publish("app_profiles", (
        words.join(vocabulary, "word").groupBy("app")
        .agg(F.collect_list(F.struct("number", "weight")).alias("w"), F.sum("weight").alias("total"))
        .select("app", F.col("w.number").alias("words"), F.col("w.weight").alias("weights"), "total")))


def _leading(found: pd.DataFrame, number: int) -> pd.DataFrame:
    """The ``number`` most similar ``other`` of each ``app``; ties go to the smaller one."""
    digits, rest, either = [], found["common"].to_numpy(), found["either"].to_numpy()
    # 88 binary digits tell all shares of whole numbers below 2**40 apart.
    for _ in range(4):
        digit, rest = np.divmod(rest << 22, either)
        digits.append(-digit)
    order = np.lexsort([found["other"], *reversed(digits), found["app"]])
    return found.iloc[order].groupby("app").head(number)


def _compare(apps: pd.DataFrame, others: pd.DataFrame, number: int) -> pd.DataFrame:
    """For each of ``apps`` its ``number`` most similar ``others``, with the weight of common words and of all."""
    found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("app", "other", "common", "either")})]
    if apps.empty or others.empty:
        return found[0]
    others = others.sort_values("app", ignore_index=True)
    for start in range(0, len(others), STRIP):
        strip = others[start:start + STRIP]
        vocabulary, row = np.unique(np.concatenate(strip["words"].to_list()), return_inverse=True)
        # A last row of zeros stands for words that none of the strip has.
        weights = np.zeros((len(vocabulary) + 1, len(strip)))
        weights[row, np.repeat(np.arange(len(strip)), strip["words"].map(len))] = np.concatenate(strip["weights"].to_list())
        common = np.empty((len(apps), len(strip)))
        for i, words in enumerate(apps["words"]):
            at = np.searchsorted(vocabulary, words)
            at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != words] = len(vocabulary)
            common[i] = weights[at].sum(axis=0)
        either = apps["total"].to_numpy()[:, None] + strip["total"].to_numpy() - common
        share = np.where(apps["app"].to_numpy()[:, None] == strip["app"].to_numpy(), 0, common / either)
        least = np.partition(share, -number, axis=1)[:, -number, None] if len(strip) > number else 0
        i, j = np.nonzero((share >= least) & (share > 0))
        found.append(_leading(pd.DataFrame({"app": i, "other": start + j, "common": common[i, j].astype(np.int64),
                                            "either": either[i, j].astype(np.int64)}), number))
    best = _leading(pd.concat(found), number)
    return best.assign(app=apps["app"].to_numpy()[best["app"]], other=others["app"].to_numpy()[best["other"]])


def similar_apps(store: TableStore, listings: DataFrame, number: int = 10, block: int = 4096) -> DataFrame:
    """For each current app the ``number`` others with the most similar description.

    Similarity is the weight of the words both have over that of the words either has.  Every
    app is compared with every other, as descriptions may have no rare words that would narrow
    the choice.  Apps are dealt into blocks of about ``block``, and each task compares two
    blocks, so its memory doesn't grow with the number of apps.
    """
    profiles = _profiles(store, listings)
    blocks = -(-profiles.count() // block)
    own = F.pmod(F.xxhash64("app"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)))
    apps = profiles.select("app", "words", "total", own.alias("block"), every.alias("other_block"))
    # Read anew, as both sides of a cogroup need columns of their own.
    others = store.read("app_profiles").select("app", "words", "weights", "total", own.alias("other_block"), every.alias("block"))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _compare(a, b, number)

    pairs = (apps.groupBy("block", "other_block").cogroup(others.groupBy("block", "other_block"))
             .applyInPandas(compare, "app string, other string, common long, either long"))
    # 24 decimals tell all shares of whole numbers below 10^12 apart.
    whole = lambda c: F.col(c).cast("decimal(12,0)")
    exact = whole("common") * F.lit(10 ** 18).cast("decimal(19,0)") / whole("either")
    rank = F.row_number().over(Window.partitionBy("app").orderBy(exact.desc(), "other"))
    return (pairs.select(F.col("app").alias("appId"), rank.alias("rank"), F.col("other").alias("similar_app_id"),
                         (F.col("common") / F.col("either")).alias("similarity"))
            .where(F.col("rank") <= number))


# Expected-result SQL (DuckDB, over tables registered as views under their names).
SIMILAR_APPS_SQL = r"""
with current as (select distinct appId, description from (
  select * from app_listings where appId is not null qualify fetched_at = max(fetched_at) over (partition by appId)) c),
words as (select distinct appId, unnest(regexp_extract_all(lower(description), '[\p{L}\p{M}]+')) as word from current),
weights as (select word, (select count(distinct appId) from current) - count(*) as weight from words group by word),
weighted as (select * from words join weights using (word) where weight > 0),
totals as (select appId, sum(weight) as total from weighted group by appId),
pairs as (select a.appId, b.appId as other, sum(a.weight) as common
          from weighted a join weighted b on a.word = b.word and a.appId <> b.appId group by all)
select p.appId, cast(row_number() over (partition by p.appId order by common / (a.total + b.total - common) desc, other)
                     as int) as rank,
       other as similar_app_id, common / (a.total + b.total - common) as similarity
from pairs p join totals a on a.appId = p.appId join totals b on b.appId = other
qualify rank <= 10
"""
