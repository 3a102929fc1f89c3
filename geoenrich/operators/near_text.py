"""Joining texts that are a few edits apart, without comparing every text with every other.

An edit inserts, deletes or replaces one character. A text is cut into a few more pieces than
there may be edits. Each edit falls into one piece at most, so some pieces stand unchanged in
the other text, moved by the characters inserted or deleted before them. Every choice of
unchanged pieces and moves that the edits allow is one key. Near texts share a key, and only
texts that share one are compared in full.
"""

from __future__ import annotations

import json
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unchanged(max_edits: int, common: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """All ways in which ``common`` pieces can survive: how much longer the other text is, and each piece's move."""
    moves = range(-max_edits, max_edits + 1)
    ways = []
    for *shifts, longer in product(moves, repeat=common + 1):
        steps = [b - a for a, b in zip([0, *shifts], [*shifts, longer])]
        if sum(map(abs, steps)) <= max_edits:
            ways += [(longer, tuple(zip(pieces, shifts))) for pieces in combinations(range(max_edits + common), common)]
    return ways


def _with_keys(texts: DataFrame, ways: list, pieces: int) -> DataFrame:
    """A row for each text and key: a hash of the text's pieces for every way that fits into it."""
    rows = [[longer, *[n for place in kept for n in place]] for longer, kept in ways]
    way = F.col("way")
    # Pieces are those of the indexed text, which is ``way[0]`` characters shorter than this one.
    length = F.char_length("text") - way[0]
    parts, fits = [], length >= 0
    for i in range(1, len(rows[0]), 2):
        piece, move = way[i], way[i + 1]
        start, end = (F.floor(length * (piece + k) / pieces).cast("int") + move for k in (0, 1))
        fits = fits & (start >= 0) & (end <= F.char_length("text"))
        parts += [piece, F.substring(F.col("text"), start + 1, end - start)]
    listed = F.explode(F.from_json(F.lit(json.dumps(rows)), "array<array<int>>"))
    return texts.withColumn("way", listed).where(fits).withColumn("key", F.xxhash64(length, *parts)).drop("way")


def near_texts(left: DataFrame, right: DataFrame, max_edits: int = 2, common: int = 3) -> DataFrame:
    """Every pair of texts of the two tables that are at most ``max_edits`` edits apart.

    Both tables have the columns ``text`` and ``region``. A left row with a region is paired
    within that region only, one without in all regions and none. Returns ``left_text``,
    ``left_region``, ``right_text``, ``right_region`` and ``n_edits``, once for each pair.
    Null texts are near to nothing.

    ``common`` pieces make a key. More of them make keys of longer parts of a text, which
    fewer texts share by chance, and more keys for each left text.
    """
    pieces = max_edits + common
    ways = _unchanged(max_edits, common)
    same = [(longer, kept) for longer, kept in ways if longer == 0 and not any(move for _, move in kept)]
    rows = [t.where(F.col("text").isNotNull()).select("text", "region").distinct() for t in (left, right)]
    # Indexed texts are found through their region, and through none by texts without a region.
    regions = F.explode(F.array_distinct(F.array("region", F.lit(None).cast("string"))))
    wanted = _with_keys(rows[0], ways, pieces).select("key", F.col("text").alias("left_text"), F.col("region").alias("left_region"))
    known = _with_keys(rows[1], same, pieces).select("key", F.col("text").alias("right_text"), F.col("region").alias("right_region"), regions.alias("within"))
    # Both sides have many rows for each text, which the planner can't foresee: neither may be broadcast.
    met = wanted.hint("merge").join(known, (wanted["key"] == known["key"]) & wanted["left_region"].eqNullSafe(known["within"]))
    checked = met.withColumn("n_edits", F.levenshtein("left_text", "right_text", max_edits)).where(F.col("n_edits") >= 0)
    return checked.select("left_text", "left_region", "right_text", "right_region", "n_edits").distinct()
