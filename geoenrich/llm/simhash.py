"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

Two 64-bit fingerprints at most ``max_bits`` apart, cut into eight segments on a
ring, have a starting segment from which every run of ``l`` segments differs in at
most ``l * max_bits / 8`` bits. The first segments of such a chain have a budget
under one bit and are therefore equal, and of the following ones with a budget of
one bit, either half is equal. Those equal parts are the join key; the whole chain
and the full distance are checked on what meets there. Only distinct fingerprints
are compared, so copies cost nothing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.components import connected_components
from geoenrich.storage import cut_lineage

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
HASH_SEED = 42


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """Unsigned fingerprint of a UTF-8 text: bits set in over half of its shingles' hashes."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = words[at : min(n, at + (1 << 16)) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if n > 1 or len(words) == shingle_words else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit number; 0 for null and wordless texts."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group. Texts without words share fingerprint zero.
    A null ``doc_id`` never names a group unless all ids of it are null.
    """
    found = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")))
    classes = found.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_fingerprints(classes.select("fp"), max_bits))
    rooted = classes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return found.join(named.select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep exactly one row of each group that :func:`near_duplicates` finds, with all its columns.

    It is the row of the smallest ``doc_id``; rows without one come last, and a hash of all
    columns decides between rows of one ``doc_id``.
    """
    row = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    # Rows travel as one column, so that none of theirs can clash with the names used here.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long")).alias("_id"), row.alias("_row"))
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "_id", "_row")
    found = cut_lineage(keyed.select(order.alias("at"), fingerprints(F.col("row.text"), shingle_words).alias("fp")))
    classes = found.groupBy("fp").agg(F.min("at").alias("at"))
    groups = connected_components(linked_fingerprints(classes.select("fp"), max_bits))
    rooted = classes.join(groups, F.col("fp") == F.col("node"), "left").select("at", F.coalesce("component", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("at").alias("at")).select("at._id", "at._row")
    # Rows alike in every column have one key, so they are reduced to one before the join.
    return keyed.dropDuplicates(["_id", "_row"]).join(first, ["_id", "_row"], "left_semi").select("row.*")


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    if not 0 < max_bits < SEGMENTS:
        raise ValueError(f"max_bits must lie between 1 and {SEGMENTS - 1}")
    keyed = distinct.select("fp", F.inline(F.array(*_chain_keys(F.col("fp"), max_bits))))
    left, right = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    differs = _rotated(F.col("a").bitwiseXOR(F.col("b")), F.col("start"))
    chained = [
        F.bit_count(F.shiftrightunsigned(differs, 64 - SEGMENT_BITS * run)) <= run * max_bits // SEGMENTS
        for run in range(1, SEGMENTS + 1)
    ]
    return left.join(right, ["start", "half", "equal"]).where(reduce(Column.__and__, chained, F.col("a") < F.col("b"))).select("a", "b").distinct()


def _rotated(value: Column, segments: Column) -> Column:
    bits = segments * SEGMENT_BITS
    return F.call_function("shiftleft", value, bits).bitwiseOR(F.call_function("shiftrightunsigned", value, 64 - bits))


def _chain_keys(fp: Column, max_bits: int) -> list[Column]:
    """The parts that a chain's budgets force to be equal, for every start and half."""
    exact = -(-SEGMENTS // max_bits) - 1
    within_one = min(SEGMENTS, -(-2 * SEGMENTS // max_bits) - 1)
    middle = (exact + within_one) // 2
    keys = []
    for start in range(SEGMENTS):
        turned = _rotated(fp, F.lit(start))
        for half, (a, b) in enumerate([(exact, middle), (middle, within_one)]):
            cut = F.shiftrightunsigned(F.shiftleft(turned, SEGMENT_BITS * a), 64 - SEGMENT_BITS * (b - a)) if b > a else F.lit(0).cast("long")
            head = F.shiftrightunsigned(turned, 64 - SEGMENT_BITS * exact) if exact else F.lit(0).cast("long")
            equal = F.shiftleft(head, SEGMENT_BITS * (b - a)).bitwiseOR(cut)
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"), equal.alias("equal")))
    return keys
