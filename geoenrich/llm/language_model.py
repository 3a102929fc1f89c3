"""Scoring texts with a byte language model by context-tree weighting, beside a word model.

Each byte is eight binary decisions, and each decision has a tree of the bytes before it.
Every node of a tree estimates the next bit from its own counts (Krichevsky-Trofimov), and
the estimates of all depths along a context are mixed by how well they coded the corpus.

Nothing that grows with the corpus is broadcast. Documents are dealt into parts; a part
lists the words and byte runs it has, gets their corpus-wide counts or code lengths back,
and scores its documents with them. A frequent word is one row per part, however often
it occurs.

Words and byte runs travel as arrays, one row for each part and bucket. They are listed in
ascending order, so answers come back without them and a part still knows whose they are.
Runs are dealt by the three bytes before the predicted one, so all nodes of three or more bytes
of context are whole in one task, and no pair of letters that is common in a language fills a
task. The nodes above them are decisions after pairs of bytes, some ten thousands in ordinary text;
their estimates are totalled first and then shared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.storage import new_work_dir

#: Bytes of context, and those of them that the shared top of the trees looks at.
DEPTH, TOP = 5, 2
#: Bytes of text in a part on average at most, and those whose runs are sorted at once.
PART_BYTES, BLOCK_BYTES = 16_000_000, 2_000_000
_END = b"\xff"
_LISTED = "part int, bucket int, words array<binary>, word_counts array<long>, runs array<long>, run_counts array<long>"
_CODED = "part int, bucket int, tokens long, distinct long, word_counts array<long>, run_logs array<float>"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_lgamma = np.vectorize(math.lgamma, otypes=[float])


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts and their end marks with its context in the upper bytes, and the number of its text.

    Each block is in ascending order. Long texts are spread over several.
    """
    pieces, owners, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) + 1, BLOCK_BYTES):
            end = at + BLOCK_BYTES
            pieces.append(text[max(at - DEPTH, 0) : at].rjust(DEPTH, b"\0") + text[at:end] + (_END if end > len(text) else b""))
            owners.append(number)
            size += len(pieces[-1])
            if size >= BLOCK_BYTES or len(pieces) == 1 << 16:
                yield _sorted_runs(pieces, owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield _sorted_runs(pieces, owners)


def _sorted_runs(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    data, lengths = np.frombuffer(b"".join(pieces), np.uint8), [len(piece) for piece in pieces]
    runs = np.zeros(len(data) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        runs <<= np.uint64(8)
        runs |= data[k : k + len(runs)]
    # A run takes 48 bits. The number of its piece fills the others, so that one plain sort keeps both together.
    runs <<= np.uint64(16)
    runs |= np.repeat(np.arange(len(pieces), dtype=np.uint16), lengths)[: len(runs)]
    whole = np.ones(len(runs), bool)
    whole[(np.cumsum(lengths)[:-1, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    runs = np.sort(runs[whole])
    return runs >> np.uint64(16), np.array(owners)[runs & np.uint64(0xFFFF)]


def _firsts(runs: np.ndarray) -> np.ndarray:
    """Where each distinct value of an ascending array begins."""
    return np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))


def _run_buckets(runs: np.ndarray, buckets: int) -> np.ndarray:
    recent = (runs >> np.uint64(8)) & np.uint64((1 << 8 * (TOP + 1)) - 1)
    return (recent * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(buckets)


def _word_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter((crc32(word) % buckets for word in words), np.int64, len(words))


def _lowered(docs: pa.Table) -> list[bytes]:
    return [(text.as_py() or b"").lower() for text in docs.column("text")]


def _list_part(docs: pa.Table, buckets: int) -> pa.Table:
    """Words (b"" ends a text) and byte runs of one part with their counts in training texts."""
    part, texts, train = docs.column("part")[0].as_py(), _lowered(docs), docs.column("train").to_numpy()
    counted = Counter(chain.from_iterable([*t.split(), b""] for t, use in zip(texts, train) if use))
    for text, use in zip(texts, train):
        if not use:
            counted.update(dict.fromkeys([*text.split(), b""], 0))
    words = sorted(counted)
    found = []
    for runs, owners in _blocks(texts):
        firsts = _firsts(runs)
        found.append((runs[firsts], np.add.reduceat(train[owners].astype(np.int64), firsts)))
    values, counts = _totals(*map(np.concatenate, zip(*found)))
    run_bucket, word_bucket = _run_buckets(values, buckets), _word_buckets(words, buckets)
    return pa.table(
        {
            "part": pa.array([part] * buckets, pa.int32()),
            "bucket": pa.array(range(buckets), pa.int32()),
            "words": _dealt(pa.array(words, pa.binary()), word_bucket, buckets),
            "word_counts": _dealt(pa.array([counted[word] for word in words], pa.int64()), word_bucket, buckets),
            "runs": _dealt(pa.array(values.astype(np.int64)), run_bucket, buckets),
            "run_counts": _dealt(pa.array(counts.astype(np.int64)), run_bucket, buckets),
        }
    )


def _dealt(values: pa.Array, bucket: np.ndarray, buckets: int) -> pa.ListArray:
    """One list of values for each bucket."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=bucket.dtype))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values.take(pa.array(order)))


def _like(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Lists of the same lengths with other values."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lists.value_lengths().to_numpy())], pa.int32()), values)


def _totals(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, and the sum of each amount over their places."""
    names, at = np.unique(keys, return_inverse=True)
    # Sums of no rows at all would be whole numbers.
    return names, *(np.bincount(at, amount, len(names)).astype(float) for amount in amounts)


def _mixed(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of nodes with these counts: log probability, the share of their own estimate, and that estimate of a one."""
    alone = _lgamma(zeros + 0.5) + _lgamma(ones + 0.5) - _lgamma(zeros + ones + 1) - math.log(math.pi)
    if below is None:
        return alone, np.ones(len(zeros)), (ones + 0.5) / (zeros + ones + 1)
    mixed = np.logaddexp(alone, below) - math.log(2)
    return mixed, np.exp(alone - math.log(2) - mixed), (ones + 0.5) / (zeros + ones + 1)


def _decisions(runs: np.ndarray, counts: np.ndarray):
    """For each of the eight bits of the last bytes: contexts (the bits before it on top), its value, and the
    nodes of every depth below the top, the deepest first."""
    byte, context = runs & 255, runs >> 8
    for k in range(8):
        bit = (byte >> (7 - k)) & 1
        contexts = ((byte >> (8 - k)) | (1 << k)) << 8 * DEPTH | context
        names, zeros, ones = _totals(contexts, counts * (bit == 0), counts * (bit == 1))
        levels, below = [], None
        for depth in range(DEPTH, TOP, -1):
            mixed, share, estimate = _mixed(zeros, ones, below)
            levels.append((names, share, estimate))
            names, zeros, ones, below = _totals(_shorter(names, depth - 1), zeros, ones, mixed)
        yield contexts, bit, levels, (names, zeros, ones, below)


def _shorter(contexts: np.ndarray, depth: int) -> np.ndarray:
    return contexts & (255 << 8 * DEPTH | (1 << 8 * depth) - 1)


def _flat(rows: pa.Table, name: str) -> np.ndarray:
    return rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _list_top(rows: pa.Table) -> pa.Table:
    """What one bucket adds to the nodes of ``TOP`` bytes of context."""
    runs, counts = _totals(_flat(rows, "runs"), _flat(rows, "run_counts"))
    found = [top for *_, top in _decisions(runs, counts)]
    return pa.table(dict(zip(["node", "zeros", "ones", "below"], map(np.concatenate, zip(*found)))))


def _top(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of ``TOP`` bytes of context in ascending order, and for each of them ``a`` and ``b`` that
    make the probability of a one ``a + b * p``, with ``p`` from the longer contexts."""
    names, *sums = _totals(*(nodes.column(c).to_numpy() for c in ("node", "zeros", "ones", "below")))
    top, a, b = names, np.zeros(len(names)), np.ones(len(names))
    levels = []
    for depth in range(TOP, -1, -1):
        mixed, share, estimate = _mixed(*sums)
        levels.append((depth, names, share, estimate))
        names, *sums = _totals(_shorter(names, max(depth - 1, 0)), *sums[:2], mixed)
    for depth, names, share, estimate in levels:
        near = np.searchsorted(names, _shorter(top, depth))
        a, b = share[near] * estimate[near] + (1 - share[near]) * a, (1 - share[near]) * b
    return top, a, b


def _code_bucket(rows: pa.Table, top: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    """For every part, the counts of its words and the log10 probability of the last byte of its runs, as listed.

    Every part also gets the number of tokens in the bucket and of distinct ones, and so those of the corpus.
    """
    names = rows.column("words").combine_chunks().flatten().dictionary_encode()
    at = names.indices.to_numpy()
    words = np.bincount(at, _flat(rows, "word_counts"), len(names.dictionary)).astype(np.int64)
    listed = _flat(rows, "runs")
    runs, counts = _totals(listed, _flat(rows, "run_counts"))
    logs = np.zeros(len(runs))
    for contexts, bit, levels, _ in _decisions(runs, counts):
        one = 0.0
        for depth, (names, share, estimate) in zip(range(DEPTH, TOP, -1), levels):
            near = np.searchsorted(names, _shorter(contexts, depth))
            one = share[near] * estimate[near] + (1 - share[near]) * one
        near = np.searchsorted(top[0], _shorter(contexts, TOP))
        one = top[1][near] + top[2][near] * one
        logs += np.log10(np.where(bit == 1, one, 1 - one))
    run_logs = logs[np.searchsorted(runs, listed)].astype(np.float32)
    return pa.table(
        {
            "part": rows.column("part"),
            "bucket": rows.column("bucket"),
            "tokens": np.full(len(rows), words.sum()),
            "distinct": np.full(len(rows), np.count_nonzero(words)),
            "word_counts": _like(rows.column("words").combine_chunks(), pa.array(words[at])),
            "run_logs": _like(rows.column("runs").combine_chunks(), pa.array(run_logs)),
        }
    )


def _as_listed(answers: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Answers that stand bucket by bucket, in the order of what was asked."""
    found = np.empty(len(bucket))
    found[np.argsort(bucket, kind="stable")] = answers
    return found


def _score_part(docs: pa.Table, known: pa.Table, buckets: int) -> pa.Table:
    texts, known = _lowered(docs), known.sort_by("bucket")
    words = sorted({b"", *chain.from_iterable(text.split() for text in texts)})
    word_logs = np.log10(_as_listed(_flat(known, "word_counts"), _word_buckets(words, buckets)) + 1)
    logs = dict(zip(words, word_logs.tolist()))
    train_tokens, distinct = (pc.sum(known.column(name)).as_py() for name in ("tokens", "distinct"))
    all_log = math.log10(train_tokens + distinct + 1)
    rows = []
    for text in texts:
        found = [logs[word] for word in text.split()] + [logs[b""]]
        rows.append((len(found), len(found) - found.count(0.0), train_tokens, math.fsum(found) - len(found) * all_log))

    values = np.unique(np.concatenate([runs[_firsts(runs)] for runs, _ in _blocks(texts)]))
    run_logs = _as_listed(_flat(known, "run_logs"), _run_buckets(values, buckets))
    scores = np.zeros(len(texts))
    for runs, owners in _blocks(texts):
        firsts = _firsts(runs)
        found = run_logs[np.searchsorted(values, runs[firsts])]
        scores += np.bincount(owners, np.repeat(found, np.diff(firsts, append=len(runs))), len(texts))
    columns = dict(zip(["n_tokens", "n_known", "train_tokens", "base_score"], map(list, zip(*rows))))
    return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), **columns, "score": scores})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with models of the texts for which ``held_out`` is false.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A-Z count as lower
    case; a null text is empty, repeated rows each count, and an empty table gives no rows. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one word counts) and ``score`` (log10 probability of the text's
    bytes and its end by context-tree weighting; over ``-log10(2)`` times the bytes it is
    the code length per byte).
    """
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PART_BYTES))
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part"),
    ).withColumn("train", ~F.col("held_out"))
    folder = new_work_dir(spark, "language-model")
    dealt.select("part", "text", "train").groupBy("part").applyInArrow(lambda rows: _list_part(rows, parts), _LISTED).write.parquet(folder)
    seen = spark.read.schema(_LISTED).parquet(folder)

    nodes = seen.select("bucket", "runs", "run_counts").groupBy("bucket").applyInArrow(_list_top, "node long, zeros double, ones double, below double")
    top = spark.sparkContext.broadcast(_top(nodes.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow()))
    known = seen.groupBy("bucket").applyInArrow(lambda rows: _code_bucket(rows, top.value), _CODED)
    return (
        dealt.select("doc_id", "text", "held_out", "part")
        .groupBy("part")
        .cogroup(known.groupBy("part"))
        .applyInArrow(lambda rows, found: _score_part(rows, found, parts), _SCORED)
    )
