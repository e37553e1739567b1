"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public byte-level vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which a forward
pass over its bytes computes; a text is scored by the product over its words.  The piece
probabilities are learned from labelled texts by expectation-maximisation over the same
segmentations, so no single cut is ever preferred.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.frames import read_documents, stored
from ratewise.llm.vocabulary import MULTILINGUAL_RANKS, read_ranks, tokenizer_file

UNDETERMINED = "und"
#: Texts whose new words are scored together, and scored words after which a task forgets them.
TEXTS_AT_ONCE, WORDS_KEPT = 500, 100_000
_RUNS = re.compile(r"[^\W\d_]+").findall
_OF_LETTERS = re.compile(rb"[a-z\x80-\xff]+").fullmatch


def letter_words(text: str | None) -> list[str]:
    """The lower-cased letter runs of a text; empty if it has no letter."""
    words = _RUNS(text.lower()) if text else []
    # The pattern also takes a few number signs, such as superscripts.
    return words if text is None or text.isascii() else [
        w for w in words if w.isalpha() or any(map(str.isalpha, w))]


@dataclass(frozen=True)
class PieceModel:
    """Piece probabilities by language; ``probability`` has a row per piece and a last row of 0."""

    languages: list[str]
    pieces: dict[bytes, int]
    probability: np.ndarray

    @cached_property
    def _known(self) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Length of the longest piece; sorted keys of all pieces, and their numbers; and which
        beginnings of a key occur, as most strings are no piece."""
        keys, numbers = [], []
        for at, group in _by_length(list(self.pieces)):
            *_, whole = _string_keys(group, len(group[0]))
            keys.append(whole[:, 0])
            numbers.append(at)
        keys, numbers = np.concatenate(keys), np.concatenate(numbers)
        order = np.argsort(keys)
        begins = np.zeros(1 << 22, bool)
        begins[keys >> np.uint64(42)] = True
        return max(map(len, self.pieces)), keys[order], np.array([*self.pieces.values()])[numbers[order]], begins

    def lattice(self, words: list[bytes]) -> np.ndarray:
        """Piece number by word, end and length, for words of one length; -1: no such piece."""
        longest, keys, numbers, begins = self._known
        size = len(words[0])
        found = np.full((len(words), size, min(size, longest)), -1, np.int32)
        for n, key in enumerate(_string_keys(words, found.shape[2])):
            word, start = np.nonzero(begins[key >> np.uint64(42)])
            key = key[word, start]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[at] == key
            found[word[known], start[known] + n, n] = numbers[at[known]]
        return found

    def forward(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each beginning of each word, by language, and the logarithm of
        the scale that keeps long words from vanishing."""
        n_words, size, longest = lattice.shape
        alpha = np.zeros((size + 1, n_words, len(self.languages)))
        alpha[0], scale = 1, np.zeros((size + 1, n_words))
        used = (lattice >= 0).any(axis=0)
        for end in range(1, size + 1):
            for n in np.flatnonzero(used[end - 1]) + 1:
                alpha[end] += alpha[end - n] * self.probability[lattice[:, end - 1, n - 1]]
            scale[end] = scale[end - 1]
            if end % 8 == 0 and end < size:
                top = alpha[end].max(axis=1)
                alpha[max(0, end - longest):end + 1] /= top[:, None]
                scale[end] += np.log(top)
        return alpha, scale

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.empty((len(words), len(self.languages)))
        for at, group in _by_length(words):
            alpha, scale = self.forward(self.lattice(group))
            out[at] = np.log(np.maximum(alpha[-1], 1e-300)) + scale[-1][:, None]
        return out


def _string_keys(words: list[bytes], longest: int) -> Iterator[np.ndarray]:
    """For lengths 1, 2, ... ``longest``: a 64-bit key of each string of that length, by word and start."""
    letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
    key = np.zeros(letters.shape, np.uint64)
    for n in range(longest):
        key = (key[:, :letters.shape[1] - n] + letters[:, n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        yield key


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        # Fewer long words at once, so that memory stays level.
        step = max(1, 50_000 // len(words[part[0]]))
        for i in range(0, len(part), step):
            yield part[i:i + step], [words[k] for k in part[i:i + step]]


def learn_pieces(texts: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang",
                 docs_per_language: int = 2000, passes: int = 3) -> PieceModel:
    """Learn piece probabilities from labelled texts.

    The model is fitted on a sample: about ``docs_per_language`` texts of each language,
    picked by a hash of their id.  Rows without a label or a letter teach nothing; without
    any labelled row the model knows no language.  Long runs of letters, as in scripts without
    spaces, teach in stretches of 16 letters.  Pieces that no lower-case word can hold are left
    out.  What reaches the driver is one number per piece and language.
    """
    labelled = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.col(lang_col).alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = {p: i for i, p in enumerate(sorted(filter(_OF_LETTERS, ranks)))}
    probability = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    probability[-1] = 0
    model = PieceModel(languages, pieces, probability)
    if not languages:
        return model

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, docs_per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1e6)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found: Counter = Counter()
            for lang, text in zip(rows["lang"], rows["text"]):
                found.update((lang, part) for w in letter_words(text) for part in (
                    [w] if len(w) <= 16 else [w[i:i + 16] for i in range(0, len(w), 16)]))
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "word", "n"])

    words = stored(sample.mapInPandas(count_words, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    for _ in range(passes):
        expected = np.zeros_like(probability)
        for r in _expected_uses(words, model).collect():
            expected[r["piece"], r["language"]] = r["uses"]
        expected[:-1] += 0.1
        model = PieceModel(languages, pieces, expected / expected.sum(axis=0))
    return model


def _expected_uses(words: DataFrame, model: PieceModel) -> DataFrame:
    """How often each piece is used, over all segmentations of all counted words."""
    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lang = rows["lang"].map({x: i for i, x in enumerate(model.languages)}).to_numpy()
            count = rows["n"].to_numpy()
            uses = np.zeros(model.probability.shape)
            for at, group in _by_length([w.encode() for w in rows["word"]]):
                own, every = lang[at], np.arange(len(at))
                lattice = model.lattice(group)
                size = lattice.shape[1]
                # One language per row, so the passes need only its column.
                p = model.probability[lattice, own[:, None, None]]
                alpha, beta = np.zeros((2, size + 1, len(at)))
                alpha[0] = beta[size] = 1
                used = [np.flatnonzero(u) + 1 for u in (lattice >= 0).any(axis=0)]
                for end in range(1, size + 1):
                    for n in used[end - 1]:
                        alpha[end] += alpha[end - n] * p[:, end - 1, n - 1]
                for end in range(size, 0, -1):
                    for n in used[end - 1]:
                        beta[end - n] += beta[end] * p[:, end - 1, n - 1]
                weight = count[at] / np.maximum(alpha[size], 1e-300)
                for end in range(1, size + 1):
                    for n in used[end - 1]:
                        np.add.at(uses, (lattice[every, end - 1, n - 1], own),
                                  weight * alpha[end - n] * p[:, end - 1, n - 1] * beta[end])
            piece, language = np.nonzero(uses[:-1])
            yield pd.DataFrame({"piece": piece, "language": language,
                                "uses": uses[piece, language]})

    return (words.mapInPandas(expect, "piece long, language long, uses double")
            .groupBy("piece", "language").agg(F.sum("uses").alias("uses")))


def predict_language(text: Column, model: PieceModel) -> Column:
    """Struct of ``lang_pred`` and ``score``, the language's share of the probability.

    A text that is null or has no letter is ``und`` with score 0; so is every text if the
    model knows no language.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number: dict[str, int] = {}
        scores = np.empty((0, len(model.languages)))
        for texts in batches:
            out: list[tuple[str, float]] = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                if len(number) > WORDS_KEPT:
                    number, scores = {}, scores[:0]
                numbered = [np.array([number.setdefault(w, len(number)) for w in letter_words(t)],
                                     np.int32) for t in texts.iloc[start:start + TEXTS_AT_ONCE]]
                if model.languages and (new := [w.encode() for w in islice(number, len(scores), None)]):
                    scores = np.concatenate([scores, model.word_scores(new)])
                out += [_best(scores[words].sum(axis=0), model.languages)
                        if len(words) and model.languages else (UNDETERMINED, 0.0)
                        for words in numbered]
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    # So declared, the prediction is not repeated for each later use of its fields.
    return predict.asNondeterministic()(text)


def _best(scores: np.ndarray, languages: list[str]) -> tuple[str, float]:
    best = int(scores.argmax())
    return languages[best], float(1 / np.exp(np.maximum(scores - scores[best], -700)).sum())


def identify_languages(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (see :func:`predict_language`) to every row.

    Input columns named like a result column are replaced.
    """
    return (docs.drop("lang_pred", "score", "__found")
            .withColumn("__found", predict_language(F.col(text_col), model))
            .select("*", "__found.lang_pred", "__found.score").drop("__found"))


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the ids that no model is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def learn_from_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> PieceModel:
    ranks = read_ranks(tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir))
    return learn_pieces(docs.where(~held_out()), ranks)


def document_languages(spark: SparkSession, folder: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the language its text is in, and whether its label was held out."""
    docs = read_documents(spark, folder)
    model = learn_from_documents(docs, tokenizer_dir)
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
