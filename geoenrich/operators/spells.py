"""Warm spells: regions that stay warm, followed over neighbouring cells and days.

The consecutive warm days of one cell form a run, found with a window over the few days of
that cell. Runs, not single days, are then linked to those of neighbouring cells that they
overlap or touch, so a cell that is warm all summer costs one link for each run beside it.
Spells are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.dates import real_date
from geoenrich.functions.geohash import DEFAULT_PRECISION, bit_counts, geohash_of_index, index_x, index_y
from geoenrich.operators.aggregates import group_by_cell
from geoenrich.operators.components import connected_components
from geoenrich.storage import cut_lineage

# Half of the eight neighbours; the other half sees the same links from the other side.
_NEIGHBOURS = ((1, 0), (1, 1), (0, 1), (-1, 1))


def warm_runs(readings: DataFrame, threshold_c: float, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Runs of consecutive days on which a cell's mean temperature is at least ``threshold_c``.

    Returns ``run`` (a number that orders runs by first day), ``cell``, ``first_day`` and
    ``last_day`` as day numbers, and the highest daily mean ``peak_c``.
    """
    day_c = F.round(F.avg("avg_tmpr_c"), 6).alias("day_c")
    days = group_by_cell(readings, real_date("wthr_date").alias("date"), precision=precision).agg(day_c)
    warm = days.where(F.col("date").isNotNull() & (F.col("day_c") >= threshold_c)).withColumn("day", F.unix_date("date"))
    island = F.col("day") - F.row_number().over(Window.partitionBy("_cell").orderBy("day"))
    runs = warm.withColumn("island", island).groupBy("_cell", "island")
    found = runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max("day_c").alias("peak_c"))
    run = F.shiftleft(F.col("first_day").cast("long"), sum(bit_counts(precision))) + F.col("_cell")
    return found.select(run.alias("run"), F.col("_cell").alias("cell"), "first_day", "last_day", "peak_c")


def _links(runs: DataFrame, precision: int) -> DataFrame:
    """Pairs of runs in neighbouring cells whose days overlap or follow each other, and each run with itself."""
    nx, ny = bit_counts(precision)
    steps = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS]))
    x, y = F.pmod(index_x(F.col("cell"), precision) + F.col("step.dx"), F.lit(1 << nx)), index_y(F.col("cell"), precision) + F.col("step.dy")
    beside = (
        runs.withColumn("step", steps)
        .where(y < (1 << ny))
        .select(F.col("run").alias("a"), F.shiftleft(x, ny).bitwiseOR(y).alias("cell"), F.col("first_day").alias("a_first"), F.col("last_day").alias("a_last"))
    )
    meet = (F.col("a_first") <= F.col("last_day") + 1) & (F.col("first_day") <= F.col("a_last") + 1)
    return beside.join(runs, "cell").where(meet).select("a", F.col("run").alias("b")).unionByName(runs.select(F.col("run").alias("a"), F.col("run").alias("b")))


def regional_warm_spells(prepared: DataFrame, readings: DataFrame, threshold_c: float = 25.0, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Warm spells over neighbouring cells and consecutive days, with the hotels in them.

    A cell and day belongs to a spell if its mean temperature is at least ``threshold_c``. Cells
    are neighbours across 180 degrees too. A spell is named by its first day and the smallest
    geohash on it; ``n_hotels`` counts distinct ids of prepared hotels in any of its cells.
    """
    runs = cut_lineage(warm_runs(readings, threshold_c, precision))
    spells = connected_components(_links(runs, precision)).select(F.col("node").alias("run"), F.col("component").alias("spell"))
    placed = cut_lineage(runs.join(spells, "run").withColumn("geohash", geohash_of_index(F.col("cell"), precision)))
    cells = placed.groupBy("spell", "geohash").agg(
        F.min(F.struct("first_day", "geohash")).alias("start"),
        F.max("last_day").alias("last_day"),
        F.sum(F.col("last_day") - F.col("first_day") + 1).alias("n_days"),
        F.max("peak_c").alias("peak_c"),
    )
    extents = cells.groupBy("spell").agg(
        F.min("start").alias("start"),
        F.max("last_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n_days").alias("n_cell_days"),
        F.max("peak_c").alias("peak_c"),
    )
    hotels = prepared.where(F.col("geohash").isNotNull()).select("id", "geohash").distinct()
    affected = cells.select("spell", "geohash").join(hotels, "geohash").groupBy("spell").agg(F.count_distinct("id").alias("n_hotels"))
    date = lambda day: F.date_from_unix_date(day).cast("string")
    return extents.join(affected, "spell", "left").select(
        date(F.col("start.first_day")).alias("start_date"),
        F.col("start.geohash").alias("start_geohash"),
        date(F.col("last_day")).alias("end_date"),
        "n_cells",
        "n_cell_days",
        "peak_c",
        F.coalesce("n_hotels", F.lit(0)).alias("n_hotels"),
    )
