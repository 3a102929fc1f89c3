"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text's terms are its words, pairs of neighbouring character kinds (letter case, digits,
single punctuation marks) and repeats of words. Words are told apart by a hash, so that new
ones need no vocabulary. A truncated singular value decomposition of the
weighted term counts of labelled texts gives the space. Every text is then compared with
all labelled vectors, in blocks, and the labels of its nearest vote by their cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.labelled import labelled_sample
from geoenrich.llm.words import word_blocks

#: Labelled texts of each label that are compared with at most, and their longest length.
FIT_EACH = 3_000
FIT_CHARACTERS = 20_000
DIMENSIONS = 64
NEIGHBOURS = 15
BLOCK_TEXTS = 256

#: Kind of each byte: lower case a, upper case A, digits 0, bytes over 0x7F as one kind
#: for each half, white space, and every punctuation mark by itself.
_KINDS = bytes(
    ord("a") if 97 <= b <= 122 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57
    else 1 if b >= 0xC0 else 2 if b >= 0x80 else 10 if b == 10 else 32 if b <= 32 else b
    for b in range(256)
)
_SEEN = sorted(set(_KINDS))
_NUMBER = np.array([_SEEN.index(k) for k in _KINDS])
_PAIRS = len(_SEEN) ** 2
_REPEATS = 2
#: Columns that words are dealt to, after those of pairs and repeats.
WORD_TERMS = 2048
#: How much all words of a text weigh beside all its pairs.
WORD_WEIGHT = 0.1
_WORDS_AT = _PAIRS + _REPEATS


def term_counts(texts) -> np.ndarray:
    """A row of term counts for each text (bytes or None)."""
    counts = np.zeros((len(texts), _WORDS_AT + WORD_TERMS), np.float32)
    for row, text in zip(counts, texts):
        for at in range(0, len(text or b""), 1 << 20):
            kinds = _NUMBER[np.frombuffer(text[at : at + (1 << 20) + 1], np.uint8)]
            row[:_PAIRS] += np.bincount(kinds[:-1] * len(_SEEN) + kinds[1:], minlength=_PAIRS)
    for first, last, hashes, lengths in word_blocks(texts):
        owner = np.repeat(np.arange(first, last), lengths)
        again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        counts[first:last, _PAIRS] = np.bincount(owner[1:][again] - first, minlength=last - first)
        distinct = np.bincount(pd.DataFrame({"o": owner, "h": hashes}).drop_duplicates()["o"].to_numpy() - first, minlength=last - first)
        counts[first:last, _PAIRS + 1] = lengths - distinct
        terms = (owner - first) * WORD_TERMS + (hashes % np.uint64(WORD_TERMS)).astype(np.int64)
        counts[first:last, _WORDS_AT:] = np.bincount(terms, minlength=(last - first) * WORD_TERMS).reshape(-1, WORD_TERMS)
    return counts


def _shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of each term's share of its text, so that length does not count."""
    shares = counts / np.maximum(counts[:, :_PAIRS].sum(axis=1, keepdims=True), 1)
    shares[:, _WORDS_AT:] = WORD_WEIGHT * counts[:, _WORDS_AT:] / np.maximum(counts[:, _WORDS_AT:].sum(axis=1, keepdims=True), 1)
    return np.sqrt(shares, out=shares)


def _directions(latent: np.ndarray) -> np.ndarray:
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)


def _weighted_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The weighted shares of all terms in each text, and the weights; rarer terms weigh more.

    The table has thousands of columns, so it is filled in blocks and weighted in place:
    no second one of its size is held.
    """
    shares = np.empty((len(texts), _WORDS_AT + WORD_TERMS), np.float32)
    having = np.zeros(shares.shape[1], np.int64)
    for at in range(0, len(texts), BLOCK_TEXTS):
        counts = term_counts(texts[at : at + BLOCK_TEXTS])
        having += (counts > 0).sum(axis=0)
        shares[at : at + BLOCK_TEXTS] = _shares(counts)
    weights = np.log((1 + len(texts)) / (1 + having)).astype(np.float32) + 1
    shares *= weights
    return shares, weights


@dataclass
class QualityModel:
    """Term weights, the projection, and labelled vectors: a few MB whatever the corpus."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _directions((_shares(counts) * self.weights) @ self.projection)

    def scores(self, texts) -> np.ndarray:
        """Share of the neighbours' similarity that votes for label 1, for each text."""
        out = []
        for at in range(0, len(texts), BLOCK_TEXTS):
            near = self.project(term_counts(texts[at : at + BLOCK_TEXTS])) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(near, best, 1), 1e-6)
            out.append((votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel | None:
    """Fit on a bounded sample of labelled documents (``FIT_EACH`` of either label).

    Without any labelled text there is no model. Repeated rows are one example.
    """
    sample = labelled_sample(docs, labels, label, FIT_EACH, FIT_CHARACTERS)
    if sample.empty:
        return None
    weighted, weights = _weighted_terms(sample["text"].tolist())
    basis = np.random.default_rng(0).standard_normal((weighted.shape[1], DIMENSIONS + 8)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    _, _, right = np.linalg.svd(weighted @ basis, full_matrices=False)
    projection = (basis @ right.T)[:, :DIMENSIONS]
    return QualityModel(weights, projection, _directions(weighted @ projection), sample["label"].to_numpy(np.float32))


def quality_score(spark: SparkSession, text: Column, model: QualityModel | None) -> Column:
    """Score of each text from 0 to 1, higher for better quality; null counts as empty.

    Without a model nothing is known to be poor, and all scores are 1.
    """
    if model is None:
        return F.lit(1.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return of(text.cast("binary"))
