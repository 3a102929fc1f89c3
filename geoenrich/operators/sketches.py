"""Cheap approximate profiles: distinct hotels per cell, temperature quantiles, heavy cells, samples.

These exist to plan work over very large inputs, so each is a single pass with
mergeable state: HyperLogLog sketches for distinct counts, Greenwald-Khanna
summaries for quantiles, and map-side partial counts per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.operators.aggregates import cell_text, group_by_cell
from geoenrich.operators.geocoding import PREPARED_HOTELS_SQL
from geoenrich.operators.spatial import VALID_READINGS_SQL

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8% relative
# standard error, so a 5% error is a six-sigma event; small sets are counted exactly.
HLL_LG_K = 14


def approx_hotels_per_cell(prepared: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct hotel ids per cell from a HyperLogLog sketch."""
    return (
        prepared.where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("approx_ids"))
    )


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact reading counts and approximate 50th and 90th percentiles of ``avg_tmpr_c`` per date.

    ``accuracy`` bounds the rank error of each percentile by ``n / accuracy``.
    """
    return readings.groupBy("wthr_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("avg_tmpr_c", [0.5, 0.9], accuracy).alias("q"),
    ).select("wthr_date", "n_readings", F.col("q")[0].alias("p50_c"), F.col("q")[1].alias("p90_c"))


def approx_heavy_cells(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Cells holding at least ``share`` of all readings, with their reading counts.

    One scan counts readings per cell with map-side partial aggregation, so each
    task sends at most one row per cell. The total then comes from a window over
    the per-cell table, which has at most 32^4 = 1,048,576 rows at precision 4, so
    it fits one task whatever the size of the input.
    """
    per_cell = cell_text(group_by_cell(readings).agg(F.count(F.lit(1)).alias("approx_readings")))
    total = F.sum("approx_readings").over(Window.partitionBy())
    return (
        per_cell.withColumn("total", total)
        .where(F.col("approx_readings") >= F.lit(share) * F.col("total"))
        .select("geohash", "approx_readings")
    )


def weather_sample(weather: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    The same seed on the same input layout gives the same rows.
    """
    return weather.sample(withReplacement=False, fraction=fraction, seed=seed)


# Reference SQL with exact counts; the sketches must agree with it within their error bounds.

APPROX_HOTELS_PER_CELL_SQL = f"""
SELECT geohash, count(DISTINCT id) AS approx_ids FROM ({PREPARED_HOTELS_SQL})
WHERE geohash IS NOT NULL GROUP BY geohash
"""

APPROX_HEAVY_CELLS_SQL = f"""
WITH r AS ({VALID_READINGS_SQL}), c AS (SELECT geohash, count(*) AS approx_readings FROM r GROUP BY geohash)
SELECT geohash, approx_readings FROM c WHERE approx_readings >= 0.01 * (SELECT count(*) FROM r)
"""
