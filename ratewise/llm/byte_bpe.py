"""Byte-level BPE by replaying the merges over a whole batch of words at once.

The distinct words of a batch form one small corpus.  An inverted index leads from the
rank of a token pair to the places where the pair stands; merges are applied in rank
order over all words together, and each merge updates only the neighbours it touches.
Spark deals out the documents, so memory depends on a batch and never on the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.frames import read_documents, stored
from ratewise.llm.vocabulary import ENGLISH_RANKS, read_ranks, tokenizer_file

#: How texts are split before merging, as published with the vocabulary.  White space is
#: spelled out because \s of the vocabulary's own library leaves out the separators \x1c-\x1f.
_SPACE = r"\p{White_Space}"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 rf"|{_SPACE}+(?!\P{{White_Space}})|{_SPACE}+")

#: Texts whose new words are merged together, and encoded words after which a task forgets them.
TEXTS_AT_ONCE, WORDS_KEPT = 500, 100_000


class MergeTable:
    """The merges of a vocabulary, by token pair.

    A merged token's id is its rank, and any two pieces that join to a known piece may
    merge, whichever pair the vocabulary was built from.
    """

    #: Stands between words and where a token was merged away; it pairs with nothing.
    GAP = 1 << 20

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[piece[:i]] << 21 | ranks[piece[i:]], rank)
                       for piece, rank in ranks.items() for i in range(1, len(piece))
                       if piece[:i] in ranks and piece[i:] in ranks)
        self._pair, self._rank = np.array([*pairs, (1 << 62, -1)]).T.copy()
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)])
        # Tokens that can go on to a merge of lower rank than their own.
        self.steps_back = {token for pair, rank in pairs
                           for token in (pair >> 21, pair & (1 << 21) - 1) if rank < token}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 where there is none."""
        pair = left << 21 | right
        at = np.searchsorted(self._pair, pair)
        return np.where(self._pair[at] == pair, self._rank[at], -1)


def replay_merges(words: list[bytes], table: MergeTable) -> list[np.ndarray]:
    """Token ids of each word (no word is empty)."""
    gap = table.GAP
    lengths = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(lengths) - 1
    token = table.of_byte[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
    token[ends] = gap
    word = np.repeat(np.arange(len(words)), lengths)
    after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
    after[-1] = len(token) - 1

    # The inverted index: rank of a pair -> the places where such pairs stand.
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []
    pair_rank = np.full(len(token), -1)

    def look_up(starts: np.ndarray) -> None:
        ranks = table.rank(token[starts], token[after[starts]])
        pair_rank[starts] = ranks
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
        if not len(order):
            return
        ranks, starts = ranks[order], starts[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in places:
                places[rank].append(starts[a:b])
            else:
                places[rank] = [starts[a:b]]
                heappush(queue, rank)

    look_up(np.arange(len(token)))
    while queue:
        rank = heappop(queue)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = np.sort(at[pair_rank[at] == rank])  # the others were changed by earlier merges
        if len(at) > 1:
            if rank in table.steps_back:
                # What this merge makes may go before the word's next merge of this rank.
                first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
                if not first.all():
                    places[rank] = [at[~first]]
                    heappush(queue, rank)
                    at = at[first]
            elif (chained := after[at[:-1]] == at[1:]).any():
                # Of overlapping pairs, every other one merges, from the left.
                index = np.arange(len(at))
                start = np.maximum.accumulate(np.where(np.concatenate([[False], chained]), 0, index))
                at = at[(index - start) % 2 == 0]
        elif not len(at):
            continue
        gone = after[at]
        token[at], token[gone] = rank, gap
        after[at] = right = after[gone]
        before[right] = at
        pair_rank[gone], pair_rank[at] = -1, -2
        left = before[at]
        look_up(np.concatenate([at, left[(left >= 0) & (pair_rank[left] != -2)]]))

    kept = np.flatnonzero(token != gap)
    return np.split(token[kept], np.searchsorted(kept, ends[:-1]))


def _encode(batches: Iterator[pd.Series], ranks: dict[bytes, int]) -> Iterator[list[bytes]]:
    split, table = regex.compile(SPLIT_PATTERN).findall, MergeTable(ranks)
    number: dict[str, int] = {}
    packed: list[bytes] = []
    for texts in batches:
        out: list[bytes] = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            if len(packed) > WORDS_KEPT:
                number, packed = {}, []
            numbered = [array("I", [number.setdefault(w, len(number)) for w in split(t or "")])
                        for t in texts.iloc[start:start + TEXTS_AT_ONCE]]
            if new := [w.encode() for w in islice(number, len(packed), None)]:
                packed += [ids.astype("<u4").tobytes() for ids in replay_merges(new, table)]
            out += [b"".join(map(packed.__getitem__, words)) for words in numbered]
        yield out


def _decode(packed: Iterable[bytes], pieces: dict[int, bytes]) -> list[bytes]:
    return [b"".join(map(pieces.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed]


def encoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Column function: text -> token ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in _encode(batches, ranks):
            yield pd.Series(packed, dtype=object)

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Column function: packed token ids -> the bytes they stand for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = {rank: p for p, rank in ranks.items()}
        for packed in batches:
            yield pd.Series(_decode(packed, pieces), dtype=object)

    return decode


def round_trip(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Column function: text -> struct of ``token_ids`` and the ``decoded`` bytes.

    One Python worker does both, where an encoder and a decoder would take one each.
    """
    @F.pandas_udf("token_ids binary, decoded binary")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = {rank: p for p, rank in ranks.items()}
        for packed in _encode(batches, ranks):
            yield pd.DataFrame({"token_ids": packed, "decoded": _decode(packed, pieces)}, dtype=object)

    # So declared, the work is not repeated for each later use of its fields.
    return there_and_back.asNondeterministic()


def encode_documents(docs: DataFrame, ranks: dict[bytes, int],
                     text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (packed, see :func:`encoder`) to every row.

    A null or empty text has no tokens.  Any text encodes, since every single byte is in
    the vocabulary.  Input columns named like a result column are replaced.
    """
    return (docs.drop("n_tokens", "token_ids")
            .withColumn("token_ids", encoder(ranks)(F.col(text_col)))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def documents_as_tokens(spark: SparkSession, folder: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded bytes."""
    ranks = read_ranks(tokenizer_file(ENGLISH_RANKS, tokenizer_dir))
    docs = read_documents(spark, folder).select("doc_id", round_trip(ranks)(F.col("text")).alias("found"))
    return stored(docs.select(
        "doc_id", (F.octet_length("found.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.token_ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256")), "token-digests")
