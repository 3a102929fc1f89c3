"""Packing of token sequences into few sequences of bounded length, by linear grouping.

Only the number of pieces of each length matters for a plan, and there are at most
``capacity`` lengths, so the plan is made from that table alone, whatever the corpus:

1. Large lengths are sorted and cut into groups of equally many pieces, and every length
   is rounded up to the largest of its group.
2. Configurations of those few sizes are chosen one by one, each the fullest that holds
   the largest size left, and used as often as the pieces allow.
3. The real pieces take the places of their rounded sizes.
4. Small pieces go, largest first, where the least room that holds them is left.

Pieces then look up their place by length and rank among the pieces of that length.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.llm.bpe import SPLIT_PATTERN, id_bytes, read_ranks
from geoenrich.storage import cut_lineage

#: Number of sizes that large lengths are rounded to, and the share of the capacity
#: from which a length counts as large.
GROUPS = 400
LARGE_SHARE = 0.25


@lru_cache(1)
def _encoding(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=read_ranks(vocabulary), special_tokens={})


def added_tokens(tokenizer: bytes) -> dict[str, int]:
    """Tokens that stand for themselves wherever a text has them, with their ids, from a tokenizer's JSON file."""
    listed = json.loads(tokenizer)["added_tokens"]
    if any(token[rule] for token in listed for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {token["content"]: token["id"] for token in listed}


def token_pieces(
    docs: DataFrame, vocabulary: bytes, added: dict[str, int], capacity: int, end_id: int = 0, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode ``text`` and cut it: rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``vocabulary`` is the content of a ``.tiktoken`` file, and ``added`` has the tokens that
    texts are cut at before they are encoded (see :func:`added_tokens`); ``ids`` are
    little-endian unsigned 32-bit integers. ``end_id`` follows every text, also an empty
    or null one. A text over ``capacity`` tokens is cut into pieces of that length, of
    which the first takes what is left over. Other columns of ``docs`` are ignored.
    """
    end = id_bytes([end_id])
    # The longest token wins where several start; without any, nothing matches.
    marks = "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"

    def pieces(ids: bytes) -> list[bytes]:
        first = (len(ids) // 4 - 1) % capacity + 1
        edges = [0, *range(4 * first, len(ids) + 1, 4 * capacity)]
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        ordinary = _encoding(vocabulary, pattern).encode_ordinary

        def encode(text: str) -> list[int]:
            first, *others = re.split(f"({marks})", text)
            ids = ordinary(first)
            for mark, part in zip(others[::2], others[1::2]):
                ids += [added[mark], *ordinary(part)]
            return ids

        decoded = (text.decode("utf-8", "replace") if text else "" for text in texts)
        return pd.Series([pieces(id_bytes(encode(text)) + end) for text in decoded], dtype=object)

    cuts = docs.select("doc_id", cut(F.col("text").cast("binary")).alias("cuts"))
    rows = cuts.select("doc_id", (F.octet_length(F.element_at("cuts", 1)) / 4).alias("first"), F.posexplode("cuts").alias("piece", "ids"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    return rows.select("doc_id", "piece", start.cast("long").alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


@dataclass
class _Run:
    """``bins`` sequences alike: the lengths they hold, each with the rank of its first piece."""

    bins: int
    room: int
    held: list[tuple[int, int]] = field(default_factory=list)

    def split(self, bins: int) -> _Run:
        """Take ``bins`` sequences off the front."""
        front = _Run(bins, self.room, list(self.held))
        self.bins -= bins
        self.held = [(length, rank + bins) for length, rank in self.held]
        return front


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces: rows of length, first rank, pieces, first sequence, offset.

    The pieces of a row go to consecutive sequences at one offset.
    """
    large = max(1, int(capacity * LARGE_SHARE))
    runs = _configurations({k: n for k, n in counts.items() if k > large}, capacity)
    _best_fit({k: n for k, n in counts.items() if 0 < k <= large}, capacity, runs)
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for length, rank in run.held:
            rows.append((length, rank, run.bins, sequence, offset))
            offset += length
        sequence += run.bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _configurations(counts: dict[int, int], capacity: int) -> list[_Run]:
    total = sum(counts.values())
    share = max(1, -(-total // GROUPS))
    groups: dict[int, list[list[int]]] = {}  # rounded size: [length, next rank, pieces left], longest first
    filled = share
    for length in sorted(counts, reverse=True):
        if filled >= share:
            groups[length], filled = [], 0
        groups[next(reversed(groups))].append([length, 0, counts[length]])
        filled += counts[length]
    left = {size: sum(n for *_, n in members) for size, members in groups.items()}
    runs = []
    while left:
        largest = max(left)
        use = _fullest(largest, left, capacity)
        bins = min(left[size] // n for size, n in use.items())
        for size, n in use.items():
            left[size] -= n * bins
            if not left[size]:
                del left[size]
        runs += _substituted(bins, [groups[size] for size, n in use.items() for _ in range(n)], capacity)
    return runs


def _fullest(largest: int, left: dict[int, int], capacity: int) -> dict[int, int]:
    """The sizes (with ``largest`` once at least) that fill most of the capacity."""
    room = capacity - largest
    last = np.full(room + 1, -1)
    last[0] = 0
    for size, n in sorted(left.items(), reverse=True):
        front = last >= 0
        for _ in range(min(n - (size == largest), room // size)):
            grown = np.zeros(room + 1, bool)
            grown[size:] = front[:-size]
            front = grown & (last < 0)
            last[front] = size
    at, use = int(np.flatnonzero(last >= 0)[-1]), {largest: 1}
    while at:
        use[int(last[at])] = use.get(int(last[at]), 0) + 1
        at -= int(last[at])
    return use


def _substituted(bins: int, places: list[list[list[int]]], capacity: int) -> list[_Run]:
    """``bins`` sequences of one configuration with real lengths in each place."""
    streams = []
    for members in places:
        taken, need = [], bins
        while need:
            length, rank, n = members[0]
            part = min(n, need)
            taken.append((length, rank, part))
            members[0] = [length, rank + part, n - part]
            if part == n:
                members.pop(0)
            need -= part
        streams.append(taken)
    runs = [_Run(bins, capacity)]
    for taken in streams:
        out, at = [], 0
        for length, rank, n in taken:
            while n:
                run = runs[at]
                if run.bins > n:
                    front = run.split(n)
                else:
                    front, at = run, at + 1
                front.held.append((length, rank))
                front.room -= length
                out.append(front)
                rank, n = rank + front.bins, n - front.bins
        runs = out
    return runs


def _best_fit(counts: dict[int, int], capacity: int, runs: list[_Run]) -> None:
    by_room: dict[int, list[_Run]] = {}
    rooms: list[int] = []

    def store(run: _Run) -> None:
        if run.room not in by_room:
            by_room[run.room] = []
            insort(rooms, run.room)
        by_room[run.room].append(run)

    for run in runs:
        store(run)
    for length in sorted(counts, reverse=True):
        rank, n = 0, counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                runs.append(_Run(max(1, n // (capacity // length)), capacity))
                store(runs[-1])
                continue
            run = by_room[rooms[at]].pop()
            if not by_room[rooms[at]]:
                del by_room[rooms.pop(at)]
            each = min(run.room // length, n)
            bins = min(run.bins, n // each)
            if bins < run.bins:
                front = run.split(bins)
                store(run)
                runs.append(front)
                run = front
            for _ in range(each):
                run.held.append((length, rank))
                rank += bins
            run.room -= each * length
            n -= each * bins
            store(run)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` needs ``length`` (1 to ``capacity``; other rows raise an error) and unique
    or repeated rows of any other columns, which are returned. Sequences are filled
    without gaps. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    others = pieces.columns
    spread = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    part = F.pmod(F.xxhash64(*others), F.lit(spread))
    kept = cut_lineage(pieces.withColumn("_part", part))
    counts = kept.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        "length", "_part", "_n", (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before")
    )
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if totals and not 1 <= min(totals) <= max(totals) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = plan(totals, capacity)
    keys = (places[:, 0] << 44) + places[:, 1]
    shared = spark.sparkContext.broadcast((keys, places))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        keys, places = shared.value
        ranks = ranks.to_numpy(np.int64)
        found = places[np.searchsorted(keys, (lengths.to_numpy(np.int64) << 44) + ranks, "right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + ranks - found[:, 1], "offset": found[:, 4]})

    local = F.row_number().over(Window.partitionBy("_part", "length").orderBy(*others)) - 1
    ranked = kept.withColumn("_local", local).join(before.drop("_n"), ["_part", "length"])
    return ranked.withColumn("_place", place("length", F.col("_local") + F.col("_before"))).select(*others, "_place.*")
