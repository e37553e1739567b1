"""Allow or block web addresses by rules, also where they are reached under another address.

Redirects and canonical links say that two addresses lead to the same page.  The connected
components over all such links are groups of aliases, and a group with a blocked address is
blocked as a whole, but for the addresses that a rule of their own allows.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.frames import stored

ALLOW, BLOCK = "allow", "block"
#: Pieces into which rows that share a key are dealt for a join.
PIECES = 16


class UrlRule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def address_key(url: Column) -> Column:
    """128 bits that stand for an address without its fragment; the case of a host doesn't count."""
    host, _ = host_and_path(url)
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)^(.*?://)[^/?#]*", "$1"), r"(?s)#.*", "")
    return F.unhex(F.md5(F.concat(host, F.lit(" "), rest)))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of the longest fitting rule's text and verdict, nulls if none fits.

    Of rules that are equal but for the verdict, the one that allows counts.
    """
    known: dict[str, dict[str, tuple[str, str]]] = defaultdict(dict)
    for rule in sorted(rules, key=lambda r: r.verdict == ALLOW):
        known[rule.host][rule.path] = rule.host + rule.path, rule.verdict
    host_sizes = sorted({len(h) for h in known})
    path_sizes = {h: sorted(set(map(len, paths))) for h, paths in known.items()}

    def find(host: str, path: str) -> tuple[str | None, str | None]:
        best = None, None
        for n in host_sizes:
            name = host[-n:]
            if name not in known or len(host) > n and host[-n - 1] != ".":
                continue
            for m in path_sizes[name]:
                rule = known[name].get(path[:m]) if m <= len(path) else None
                if rule and len(rule[0]) > len(best[0] or ""):
                    best = rule
        return best

    @F.pandas_udf("rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find(h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"],
                            dtype=object)

    # So declared, the rules are not searched again for each later use.
    return look_up.asNondeterministic()(host, path)


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[UrlRule], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``links`` has two columns of addresses that lead to the same page, such as redirects and
    canonical links; their order doesn't matter, and rows with a null link nothing.  A page's own
    rule decides.  A page without one is blocked if an alias is blocked by a rule, at any number of
    links and whether or not ``pages`` holds that alias; else it is allowed.  Null and unreadable
    addresses have an empty host and path.  Input columns named like a result column are replaced.
    """
    def judged(df: DataFrame, url: str) -> DataFrame:
        host, path = host_and_path(F.col(url))
        return (df.withColumn("host", host).withColumn("path", path)
                .withColumn("__found", fitting_rule(F.col("host"), F.col("path"), rules)))

    links = links.toDF("a", "b").where("a is not null and b is not null")
    ends = links.select(F.explode(F.array("a", "b")).alias("url")).distinct()
    blocked = (judged(ends, "url").where(F.col("__found.verdict") == BLOCK)
               .select(address_key(F.col("url")).alias("node")).distinct())
    groups = stored(connected_components(
        links.select(address_key(F.col("a")).alias("a"), address_key(F.col("b")).alias("b"))), "aliases")

    # A group or an address may hold a large share of all rows, so both joins deal them out.
    pieces = F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece")
    blocked_groups = groups.join(blocked, "node").select("component").distinct().select("component", pieces)
    aliases = (groups.withColumn("piece", F.pmod(F.xxhash64("node"), F.lit(PIECES)).cast("int"))
               .join(blocked_groups, ["component", "piece"]).select(F.col("node").alias("__node"), pieces))
    pages = judged(pages.drop("host", "path", "rule", "verdict"), url_col)
    key = address_key(F.col(url_col))
    return (pages.withColumn("__key", key)
            .withColumn("__piece", F.pmod(F.xxhash64(id_col), F.lit(PIECES)).cast("int"))
            .join(aliases, (F.col("__key") == F.col("__node")) & (F.col("__piece") == F.col("piece")), "left")
            .withColumn("rule", F.col("__found.rule"))
            .withColumn("verdict", F.coalesce("__found.verdict", F.when(F.col("__node").isNotNull(), BLOCK),
                                              F.lit(ALLOW)))
            .drop("__found", "__key", "__piece", "__node", "piece"))
