"""Language identification by unigram pieces, summed over all segmentations.

A language is a set of probabilities over the pieces of a fixed public
vocabulary. A word can be cut into pieces in many ways; a forward pass adds up
the probabilities of all of them, so no single segmentation has to be right.
Pieces never cross words, hence a text's likelihood is the product over its
words, and each distinct word is scored once per task.

The piece probabilities are relative frequencies of every occurrence of a piece
in a sample of labelled texts, smoothed by one occurrence each, with single
characters outside the vocabulary sharing one further entry. The sample is
bounded for each language by itself, so that rare ones are learnt too.

Defined results: words are runs of letters, lower-cased; a null text or one
without letters is ``und`` with score 0, as is every text if nothing was
labelled; the score is the posterior probability of the language with all
languages equally likely before; ties go to the language first in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from readership.llm.windows import span_hashes

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
REMEMBERED_WORDS = 150_000  # scores kept per task; beyond it they are worked out anew
SCORED_TOGETHER = 20_000  # words


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    words = WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    # \w also takes numerals that are no letters, such as superscripts, fractions and Roman ones.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


class Pieces:
    """The pieces of a vocabulary file, found in words by their hashes."""

    def __init__(self, vocabulary_file: str):
        model = SentencePieceProcessor(model_file=vocabulary_file)
        pieces = {model.id_to_piece(i).lower() for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i))}
        self.pieces = sorted(p for p in pieces if WORD.fullmatch(p.removeprefix(WORD_START) or "a"))
        self.longest = max(map(len, self.pieces))
        hashes = np.concatenate([span_hashes(_codes(p), np.array([0]), np.array([len(p)])) for p in self.pieces])
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]

    def __len__(self) -> int:
        """Entries, with the last for single characters outside the vocabulary."""
        return len(self.pieces) + 1

    def find(self, codes: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
        """The piece at each span of a given length, or -1."""
        hashes = span_hashes(codes, starts, starts + length)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        found = np.where(self._hashes[at] == hashes, self._order[at], -1)
        return np.where(found < 0, len(self.pieces), found) if length == 1 else found


@lru_cache(maxsize=1)
def pieces_of(vocabulary_file: str) -> Pieces:
    """The pieces of a file, read once per Python process."""
    return Pieces(vocabulary_file)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def _words_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length: the places of its words in the list, and their characters as a table."""
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, _codes("".join(WORD_START + words[i] for i in at)).reshape(len(at), n + 1)


def count_pieces(pieces: Pieces, words: list[str], weights: np.ndarray) -> np.ndarray:
    """How often each piece occurs anywhere in the words, each counted by its weight."""
    counts = np.zeros(len(pieces))
    for at, codes in _words_by_length(words):
        n = codes.shape[1]
        for length in range(1, min(n, pieces.longest) + 1):
            starts = np.arange(len(at))[:, None] * n + np.arange(n - length + 1)
            found = pieces.find(codes.reshape(-1), length, starts)
            hit = found >= 0
            counts += np.bincount(found[hit], np.broadcast_to(weights[at][:, None], found.shape)[hit], len(pieces))
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of the pieces of a vocabulary, with one column per language."""

    vocabulary_file: str
    languages: list[str]
    probabilities: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """The log-likelihood of each word in each language, over all segmentations."""
        pieces, out = pieces_of(self.vocabulary_file), np.zeros((len(words), len(self.languages)))
        table = np.vstack([self.probabilities, np.zeros(len(self.languages))])  # the last row, -1, is for no piece
        for at, codes in _words_by_length(words):
            n = codes.shape[1]
            row = np.arange(len(at)) * n
            before = [np.ones((len(at), len(self.languages)))]  # forward sums, latest last
            for end in range(1, n + 1):
                total = sum(
                    before[-length] * table[pieces.find(codes.reshape(-1), length, row + end - length)]
                    for length in range(1, min(end, pieces.longest) + 1)
                )
                scale = total.max(axis=1, keepdims=True) if end % 8 == 0 else None
                before = [*before[-pieces.longest + 1 :], total]
                if scale is not None:
                    before = [b / scale for b in before]
                    out[at] += np.log(scale)
            out[at] += np.log(np.maximum(before[-1], 1e-300))
        return out


def train(labelled: DataFrame, vocabulary_file: str, sample_documents: int = 5_000) -> LanguageModel:
    """Learns a model from (doc_id, text, lang) rows without nulls.

    About ``sample_documents`` of each language are used, chosen by a hash of
    the id, or all where there are no more.
    """
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()
    shares = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample_documents / r["n"])))).cast("map<string,double>")
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(vocabulary_file)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = pd.Series(list(chain.from_iterable(map(words_of, texts))), dtype=object).value_counts()
                counts = count_pieces(pieces, list(words.index), words.to_numpy())
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "piece": seen, "n": counts[seen]})

    counts = sample.mapInPandas(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.ones((len(pieces_of(vocabulary_file)), len(languages)))
    table[counts["piece"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(vocabulary_file, languages, table / table.sum(axis=0))


def identifier(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from text to a struct of its language (lang) and score."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(shared.value)
        for texts in batches:
            found = [scorer.identify(texts.iloc[i : i + 512]) for i in range(0, len(texts), 512)]
            yield pd.DataFrame(list(chain.from_iterable(found)), columns=["lang", "score"])

    return identify.asNondeterministic()  # so that a filter on the result does not run it again


class TextScorer:
    """Scores texts with a model, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._places: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)))

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self._places))
        if len(self._places) > REMEMBERED_WORDS:
            self._places, self._scores, new = {}, self._scores[:0], list(words)
        self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
        scored = [self._model.score_words(new[i : i + SCORED_TOGETHER]) for i in range(0, len(new), SCORED_TOGETHER)]
        self._scores = np.concatenate([self._scores, *scored])

    def identify(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """The most likely language of each text, with its posterior probability."""
        found = [words_of(t) if t and self._model.languages else [] for t in texts]
        self._learn(set(chain.from_iterable(found)))
        out = []
        for words in found:
            if not words:
                out.append((UNDETERMINED, 0.0))
                continue
            places = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
            total = self._scores[places].sum(axis=0)
            top = int(total.argmax())
            out.append((self._model.languages[top], float(1 / np.exp(total - total[top]).sum())))
        return out
