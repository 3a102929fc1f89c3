"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

All arithmetic is on whole numbers, so codes and errors are exact and the same on any cluster.

The nearest entry is found by slicing. For each dimension the entries are sorted, and every
position in that order keeps a bitmask of the entries before it. A radius around a part picks
one range per dimension, and two masks give the entries in it. Where the ranges of all
dimensions agree, the masks leave the few entries that can be nearest, which are then compared
exactly. The radius is the distance to the best of the entries beside the part in its first
dimensions, so the nearest entry always lies within it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Whole-number components are kept within this, so that squared distances fit a long.
LARGEST = 1 << 24
#: Dimensions whose neighbouring entries are tried for the first radius.
PROBES = 16
#: Numbers held at once while candidates are compared.
BLOCK_NUMBERS = 1 << 21


class SlicedCodebook:
    """The nearest of up to some hundred entries (rows of whole numbers) for many vectors."""

    def __init__(self, entries: np.ndarray):
        count, width = entries.shape
        self.entries, self.words = entries, -(-count // 64)
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        own = np.zeros((count, self.words), np.uint64)
        own[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.before = np.zeros((width, count + 1, self.words), np.uint64)
        for k in range(width):
            np.bitwise_or.accumulate(own[self.order[:, k]], axis=0, out=self.before[k, 1:])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for each vector; of equally near entries, the first."""
        rows = max(1, BLOCK_NUMBERS // max(1, self.entries.size))
        found = [self._nearest(vectors[at : at + rows]) for at in range(0, len(vectors), rows)]
        codes, errors = zip(*found) if found else ([np.zeros(0, np.int64)],) * 2
        return np.concatenate(codes), np.concatenate(errors)

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, entries = self._candidates(vectors, self._radius(vectors))
        errors = np.square(vectors[rows] - self.entries[entries]).sum(axis=1)
        least = np.minimum.reduceat(errors, np.searchsorted(rows, np.arange(len(vectors))))
        best = np.flatnonzero(errors == least[rows])[::-1]
        codes = np.empty(len(vectors), np.int64)
        codes[rows[best]] = entries[best]  # the last assignment, of the smallest entry, stays
        return codes, least

    def _radius(self, vectors: np.ndarray) -> np.ndarray:
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        for k in range(min(PROBES, vectors.shape[1])):
            beside = np.minimum(np.searchsorted(self.sorted[:, k], vectors[:, k]), len(self.entries) - 1)
            np.minimum(least, np.square(vectors - self.entries[self.order[beside, k]]).sum(axis=1), out=least)
        return np.sqrt(least).astype(np.int64) + 1

    def _candidates(self, vectors: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows, ascending, and entries that lie within the radius in every dimension."""
        inside = np.full((len(vectors), self.words), ~np.uint64(0))
        for k in range(vectors.shape[1]):
            low = np.searchsorted(self.sorted[:, k], vectors[:, k] - radius, side="left")
            high = np.searchsorted(self.sorted[:, k], vectors[:, k] + radius, side="right")
            inside &= self.before[k, high] ^ self.before[k, low]
        bits = np.unpackbits(inside.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits[:, : len(self.entries)])


def whole_vectors(embeddings: DataFrame, parts: int = 4, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and the vector as whole numbers, ``floor(1024 * x)``, for each usable row.

    Rows are left out whose vector is null or empty, holds null or non-finite components, or
    is not of the table's commonest length. Components beyond 16,384 are cut off there. Where the length is
    no multiple of ``parts``, zeros are added at the end.
    """
    usable = embeddings.select("vec_id", "label", F.col(vector).alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = common.length if common else 0
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)))
    padding = F.array_repeat(F.lit(0).cast("long"), -length % parts)
    return usable.where(F.size("vector") == length).select("vec_id", "label", F.concat(whole, padding).alias("whole"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assigned(vectors: np.ndarray, codebooks: list[np.ndarray]):
    """For each part: its slice of the vectors, their entries and squared distances."""
    for values, book in zip(np.split(vectors, len(codebooks), axis=1), codebooks):
        yield values, *SlicedCodebook(book).nearest(values)


def _improved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry at the mean, rounded down, of the parts assigned to it.

    Every task returns one row of sums for each entry, which Spark adds up.
    """
    width = codebooks[0].shape[1]

    def sums(batches):
        totals = [np.zeros((len(book), width + 1), np.int64) for book in codebooks]
        for batch in batches:
            for total, (values, codes, _) in zip(totals, _assigned(_matrix(batch.column(0)), codebooks)):
                np.add.at(total[:, 1:], codes, values)
                total[:, 0] += np.bincount(codes, minlength=len(total))
        for part, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            columns = [pa.array(np.full(len(used), part)), pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "totals"])

    totals = [F.sum(F.col("totals")[k]) for k in range(width + 1)]
    found = vectors.select("whole").mapInArrow(sums, "part long, entry long, totals array<long>").groupBy("part", "entry").agg(F.array(*totals))
    improved = [book.copy() for book in codebooks]
    for part, entry, (count, *total) in found.collect():
        improved[part][entry] = [t // count for t in total]
    return improved


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """A codebook for each part, from the rows of :func:`whole_vectors`.

    The vectors of the smallest ids are the first entries. Each round reads all vectors,
    assigns their parts and moves every entry to the mean of its parts; unused entries stay.
    What reaches the driver is bounded by the codebooks' size. Without vectors there are none.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").collect()
    if not first:
        return []
    codebooks = np.split(np.array([row.whole for row in first], np.int64), parts, axis=1)
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def codes_of(whole: Column, codebooks: list[np.ndarray]) -> Column:
    """``code``, one byte for each part, and ``error``, the squared distance to what it stands for."""

    @F.arrow_udf("code binary, error long")
    def coded(vectors: pa.Array) -> pa.Array:
        found = [(codes, errors) for _, codes, errors in _assigned(_matrix(vectors), codebooks)]
        codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
        rows = pa.array([row.tobytes() for row in codes], pa.binary())
        return pa.StructArray.from_arrays([rows, pa.array(sum(errors for _, errors in found))], ["code", "error"])

    return coded(whole)


def codebooks_sha256(codebooks: list[np.ndarray]) -> str:
    """Digest of all entries' components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame, parts: int = 4, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors (``vec_id``, ``label``, ``code``, ``error``), and the codebooks to read them.

    Rows that repeat an id or vector each have a code and count in every mean. See
    :func:`whole_vectors` for unusable rows; an empty table gives no rows and no codebooks.
    """
    vectors = whole_vectors(embeddings, parts)
    codebooks = fit_codebooks(vectors, parts, rounds=rounds)
    if not codebooks:
        return vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), []
    return vectors.select("vec_id", "label", codes_of(F.col("whole"), codebooks).alias("coded")).select("vec_id", "label", "coded.*"), codebooks
