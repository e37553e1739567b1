"""Keyword sentiment of review text and rating contradictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that mark review text as positive or negative.  Each counts once
# when it occurs anywhere in the lower-cased text, as a plain substring.
POSITIVE_KEYWORDS = [
    "great", "love", "excellent", "amazing", "fantastic", "good", "best",
    "perfect", "awesome", "nice", "clean",
]
NEGATIVE_KEYWORDS = [
    "bad", "worst", "terrible", "horrible", "crash", "broken", "useless", "bug",
    "slow", "expensive", "issue", "problem", "laggy", "drain", "stopped", "sync",
]


def _polarity_balance(text: Column, positive: list[str], negative: list[str]) -> Column:
    """Positive minus negative keywords present in ``text`` (each once).

    A flat sum of substring tests stays inside whole-stage code generation;
    callers reference the balance once so it is evaluated once per row.
    """
    total = F.lit(0)
    for k in positive:
        total = total + F.contains(text, F.lit(k)).cast("int")
    for k in negative:
        total = total - F.contains(text, F.lit(k)).cast("int")
    return total


_LABELS = ["negative", "neutral", "positive"]


def sentiment(col, positive=None, negative=None) -> Column:
    """'positive', 'negative' or 'neutral' from keyword counts.

    Null, empty and white-space-only text is neutral.  The keyword balance
    is referenced once, so a plan never evaluates it twice per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    balance = _polarity_balance(F.lower(c), positive or POSITIVE_KEYWORDS,
                                negative or NEGATIVE_KEYWORDS)
    blank = c.isNull() | c.rlike(r"(?U)^\s*$")
    return F.when(blank, F.lit("neutral")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in _LABELS]), (F.signum(balance) + 2).cast("int")))


def contradiction(sentiment_col, score_col, low: float = 2, high: float = 4) -> Column:
    """True for positive text with score <= low or negative text with
    score >= high; never null.  The sentiment is referenced once."""
    s = F.col(sentiment_col) if isinstance(sentiment_col, str) else sentiment_col
    r = F.col(score_col) if isinstance(score_col, str) else score_col
    rule = F.create_map(F.lit("positive"), r <= low, F.lit("negative"), r >= high)
    return F.coalesce(F.element_at(rule, s), F.lit(False))


def keyword_table(positive=None, negative=None) -> list[tuple[str, str]]:
    """(keyword, polarity) pairs."""
    return [(k, "positive") for k in (positive or POSITIVE_KEYWORDS)] + [
        (k, "negative") for k in (negative or NEGATIVE_KEYWORDS)
    ]
