"""Removal of passages that stand earlier in the corpus, with a count-min prefilter.

The corpus is read twice before texts are cut:

1. Every window of ``window_words`` words holds shorter runs of words; the one with
   the smallest hash is its anchor. Equal windows have equal anchors at different
   places. Each partition counts its anchors in a count-min sketch, and the merged
   sketch never underestimates, so a window whose anchor is estimated to stand once
   cannot be repeated.
2. The remaining windows are grouped exactly, by 128-bit hashes. Repeats inside a
   partition are settled there, so a group gets one row per partition at most,
   however often a passage occurs.

All words covered by a window that stands earlier are then removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.llm.words import rolling, word_blocks

#: log2 of the cells in each of the sketch's two rows. The merged sketch takes a bit
#: per cell (16 MB a row), on the driver and in each worker. About two million
#: million words need 2**40 cells for a sharp prefilter; with fewer cells more
#: windows are grouped exactly, and the result stays the same.
SKETCH_BITS = 27
BLOCK_BITS = 19
#: Anchors held by a task before it passes on a partial sketch, and windows before it
#: settles repeats among them.
HELD = 3_000_000

CUT_COLUMNS = ("kept_text", "n_words", "n_removed")

_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_PLACE = np.uint64((1 << 24) - 1)


def remove_repeated_passages(docs: DataFrame, window_words: int = 20, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Cut every word covered by a run of ``window_words`` words that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or earlier in the same one.
    ``docs`` needs ``doc_id`` and ``text``; all its columns are returned, ``text``
    unchanged, with ``kept_text`` (the kept words joined by single spaces), ``n_words``
    and ``n_removed``, which replace columns of these names. Null texts have no words. Documents shorter than a window keep
    all words. Repeated rows of one document are the same place, so none counts as
    earlier. Documents without ``doc_id`` have no order and are left whole.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.hash("text").alias("version")).where(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    )
    repeated = _repeated_cells(source.select("text"), window_words, sketch_bits)
    windows = _candidate_windows(source, repeated, window_words, sketch_bits)
    first = F.rank().over(Window.partitionBy("h1", "h2").orderBy("doc_id", "start")) == 1
    covered = (
        windows.withColumn("first", first)
        .where(F.col("settled") | ~F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.shiftleft("start", 32).bitwiseOR(F.col("run"))).alias("runs"))
    )
    # Rows travel as one column, so that none of theirs can clash with the names used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.hash("text").alias("version"))
    joined = rows.join(covered, ["doc_id", "version"], "left")
    cut = joined.select("row", _cutter(window_words)(F.col("row.text").cast("binary"), "runs").alias("cut"))
    return cut.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in CUT_COLUMNS], "cut.*")


def _anchors(hashes: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows within one text each, and the anchor key of each window.

    The upper 40 bits of a key are the anchor's hash and the lower 24 its place in the
    block, so the smallest key of a window is its leftmost smallest run.
    """
    gram = max(1, window // 2)
    grams = rolling(hashes, gram, _FACTORS[0])
    keys = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    span, reach = window - gram + 1, 1
    while reach * 2 <= span:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    if reach < span:
        keys = np.minimum(keys[: len(keys) - (span - reach)], keys[span - reach :])
    ends = np.repeat(np.cumsum(lengths), lengths)[: len(keys)]
    starts = np.flatnonzero(np.arange(len(keys)) + window <= ends)
    return starts, keys[starts]


def _cells(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    anchor = keys >> np.uint64(24)
    return tuple(((anchor + np.uint64(k)) * np.uint64(f)) >> np.uint64(64 - bits) for k, f in enumerate(_FACTORS[1:]))


def _repeated_cells(texts: DataFrame, window: int, bits: int) -> list[np.ndarray]:
    """For each row of the merged sketch, a bit per cell that counts two or more."""
    block_bits = min(BLOCK_BITS, bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for *_, hashes, lengths in word_blocks(batch.column(0).to_pylist()):
                if len(hashes) >= window:
                    keys = _anchors(hashes, lengths, window)[1]
                    held.append(keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys)
                    size += len(held[-1])
                if size >= HELD:
                    yield from partial(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield from partial(np.concatenate(held))

    def partial(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row, cells in enumerate(_cells(keys, bits)):
            cells = np.sort(cells)
            new = np.r_[True, cells[1:] != cells[:-1]]
            again = np.zeros(len(cells), bool)
            again[1:] = ~new[1:] & new[:-1]
            cells = cells[new | again].astype(np.int64)
            blocks, at = np.unique(cells >> block_bits, return_index=True)
            parts = [x.astype(np.uint32).tobytes() for x in np.split(cells & ((1 << block_bits) - 1), at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([row] * len(parts), pa.int32()), pa.array(blocks, pa.int64()), pa.array(parts, pa.binary())], ["row", "block", "cells"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << block_bits, np.uint8)
        for batch in batches:
            for part in batch.column("cells").to_pylist():
                found = np.bincount(np.frombuffer(part, np.uint32), minlength=len(counts))
                counts = np.minimum(counts + np.minimum(found, 2), 2).astype(np.uint8)
        if (counts > 1).any():
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int64()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["row", "block", "cells"])

    shape = "row int, block long, cells binary"
    merged = texts.mapInArrow(sketch, shape).groupBy("row", "block").applyInArrow(merge, shape)
    rows = [np.zeros(max(1, (1 << bits) // 8), np.uint8) for _ in _FACTORS[1:]]
    for found in merged.collect():
        part = np.frombuffer(found.cells, np.uint8)
        rows[found.row][found.block * len(part) : (found.block + 1) * len(part)] = part
    return rows


def _candidate_windows(source: DataFrame, repeated: list[np.ndarray], window: int, bits: int) -> DataFrame:
    """Windows whose anchor is estimated repeated: the first of each kind in its task, and runs settled there.

    A settled run covers ``run`` windows that stand earlier in the same task's rows; it
    gets a hash of its own place, so that it takes part in no group.
    """
    shared = source.sparkSession.sparkContext.broadcast(repeated)
    names = ["h1", "h2", "doc_id", "version", "start", "run", "settled"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = np.asarray(batch.column("doc_id").cast(pa.int64()))
            versions = np.asarray(batch.column("version"))
            for first, last, hashes, lengths in word_blocks(batch.column("text").to_pylist()):
                starts, keys = _anchors(hashes, lengths, window)
                found = np.ones(len(keys), bool)
                for cells, row in zip(_cells(keys, bits), shared.value):
                    found &= (row[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & 1 == 1
                starts = starts[found]
                doc = np.repeat(np.arange(last - first), lengths)[starts]
                begins = np.cumsum(lengths) - lengths
                held.append((rolling(hashes, window, _FACTORS[1])[starts], rolling(hashes, window, _FACTORS[2])[starts], ids[first:last][doc], versions[first:last][doc], starts - begins[doc]))
                size += len(starts)
                if size >= HELD:
                    yield settle(held)
                    held, size = [], 0
        if size:
            yield settle(held)

    def settle(held: list[tuple]) -> pa.RecordBatch:
        h1, h2, ids, versions, starts = (np.concatenate(x) for x in zip(*held))
        by = np.lexsort((starts, ids, h1))
        a, b, i, s = h1[by], h2[by], ids[by], starts[by]
        head = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
        at = np.maximum.accumulate(np.where(head, np.arange(len(by)), 0))
        later = np.empty(len(by), bool)
        later[by] = (i != i[at]) | (s != s[at])
        settled = np.flatnonzero(later)
        i, v, s = ids[settled], versions[settled], starts[settled]
        new = np.r_[True, (i[1:] != i[:-1]) | (v[1:] != v[:-1]) | (s[1:] != s[:-1] + 1)][: len(s)]
        at = np.flatnonzero(new)
        run = np.diff(np.r_[at, len(s)])
        place = (i[at].astype(np.uint64) * np.uint64(_FACTORS[0])) ^ s[at].astype(np.uint64)
        keep = ~later
        columns = [
            np.r_[h1[keep], place].view(np.int64),
            np.r_[h2[keep], ~place].view(np.int64),
            np.r_[ids[keep], i[at]],
            np.r_[versions[keep], v[at]],
            np.r_[starts[keep], s[at]],
            np.r_[np.ones(keep.sum(), np.int64), run],
            np.r_[np.zeros(keep.sum(), bool), np.ones(len(at), bool)],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return source.mapInArrow(find, "h1 long, h2 long, doc_id long, version int, start long, run long, settled boolean")


def _cutter(window: int):
    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, runs):
            words = text.split() if text else []
            n = len(words)
            if found is not None:
                found = np.asarray(found, np.int64)
                starts, lengths = found >> 32, found & 0xFFFFFFFF
                edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths + window - 1, minlength=n + 1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:n] == 0)]
            rows.append((b" ".join(words).decode("utf-8", "replace"), n, n - len(words)))
        return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    return cut
