"""Hotel identity: repeated ids, chains by normalised name, likely-same places, balanced cells.

Linking hotels that share a normalised address never builds the pairs of a
group: each id is linked to its (address, country) key, and connected
components are found over those links. A key shared by a third of all hotels is one group of an ordinary
aggregation, reduced map-side, not a quadratic set of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import parse_coord
from geoenrich.functions.geohash import geohash
from geoenrich.functions.text import normalize_text
from geoenrich.operators.components import connected_components
from geoenrich.schemas import HOTEL_COLUMNS


def hotel_duplicates(hotels: DataFrame) -> DataFrame:
    """Ids occurring in more than one row, with row counts and the columns that disagree.

    A column disagrees when its smallest and largest values differ, or when some
    but not all distinct rows hold NULL in it; both are plain aggregates.
    """
    rows = hotels.select(*HOTEL_COLUMNS).groupBy(*HOTEL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    others = [c for c in HOTEL_COLUMNS if c != "id"]
    per_id = rows.groupBy("id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        *[
            (
                F.coalesce(F.min(c) != F.max(c), F.lit(False))
                | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"_d_{c}")
            for c in others
        ],
    )
    differing = F.array_sort(
        F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]), lambda x: x.isNotNull())
    )
    return per_id.where(F.col("n_rows") > 1).select("id", "n_rows", "n_distinct", differing.alias("differing"))


def chain_sizes(hotels: DataFrame) -> DataFrame:
    """Distinct ids, countries and raw spellings per normalised hotel name (NULL names left out)."""
    named = hotels.where(F.col("name").isNotNull()).select(
        "id", "name", normalize_text(F.col("name")).alias("norm_name"), normalize_text(F.col("country")).alias("norm_country")
    )
    return named.groupBy("norm_name").agg(
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("norm_country").alias("n_countries"),
        F.count_distinct("name").alias("n_spellings"),
    )


def hotel_entity_clusters(hotels: DataFrame) -> DataFrame:
    """Connected components of hotel ids linked by equal normalised (address, country).

    Each id is linked to the smallest id of every (address, country) it occurs with,
    so a shared address costs one edge per id. An id without a usable address is a
    cluster of its own.
    """
    place = ["k_address", "k_country"]
    links = (
        hotels.select(
            "id",
            normalize_text(F.col("address")).alias("k_address"),
            normalize_text(F.col("country")).alias("k_country"),
        )
        .where(F.col("k_address").isNotNull() & F.col("k_country").isNotNull())
        .distinct()
    )
    first = links.groupBy(*place).agg(F.min("id").alias("first_id"))
    found = connected_components(links.join(first, place).select("id", "first_id"))
    labels = (
        hotels.select("id").distinct()
        .join(found, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("component", "id").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")


def adaptive_cells(prepared: DataFrame, max_hotels: int = 100, max_precision: int = 8) -> DataFrame:
    """Geohash cells split until none holds more than ``max_hotels`` points or reaches ``max_precision``.

    Each distinct prepared row is a point at its geocoded position. Points are
    counted once per finest cell; every coarser count is a prefix sum of that small
    table, and a cell is final when it is small enough (or finest) and its parent
    was split. No loop and no per-point work beyond the first cell assignment.
    """
    points = prepared.distinct().select(
        geohash(parse_coord(F.col("latitude")), parse_coord(F.col("longitude")), max_precision).alias("cell")
    ).where(F.col("cell").isNotNull())
    finest = points.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    levels = F.explode(
        F.array(*[F.struct(F.lit(p).alias("precision"), F.substring("cell", 1, p).alias("geohash")) for p in range(1, max_precision + 1)])
    )
    counts = (
        finest.select(levels.alias("lvl"), "n")
        .groupBy("lvl.precision", "lvl.geohash")
        .agg(F.sum("n").alias("n_hotels"))
    )
    parents = counts.select(
        (F.col("precision") + 1).alias("precision"), F.col("geohash").alias("parent"), F.col("n_hotels").alias("parent_n")
    )
    children = counts.withColumn("parent", F.expr("substring(geohash, 1, precision - 1)"))
    joined = children.join(parents, ["precision", "parent"], "left")
    final = joined.where(
        ((F.col("precision") == 1) | (F.col("parent_n") > max_hotels))
        & ((F.col("n_hotels") <= max_hotels) | (F.col("precision") == max_precision))
    )
    return final.select("geohash", F.col("precision").cast("int"), F.col("n_hotels").cast("bigint"))


# Reference SQL over a table named hotels.

HOTEL_DUPLICATES_SQL = """
WITH g AS (
  SELECT id, count(*) AS n_rows,
         count(DISTINCT (name, country, city, address, latitude, longitude)) AS n_distinct,
         count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1 AS d_name,
         count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 AS d_country,
         count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 AS d_city,
         count(DISTINCT address) + max(CASE WHEN address IS NULL THEN 1 ELSE 0 END) > 1 AS d_address,
         count(DISTINCT latitude) + max(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) > 1 AS d_latitude,
         count(DISTINCT longitude) + max(CASE WHEN longitude IS NULL THEN 1 ELSE 0 END) > 1 AS d_longitude
  FROM hotels GROUP BY id HAVING count(*) > 1
)
SELECT id, n_rows, n_distinct,
       list_sort(list_filter([CASE WHEN d_address THEN 'address' END, CASE WHEN d_city THEN 'city' END,
                              CASE WHEN d_country THEN 'country' END, CASE WHEN d_latitude THEN 'latitude' END,
                              CASE WHEN d_longitude THEN 'longitude' END, CASE WHEN d_name THEN 'name' END],
                             lambda x: x IS NOT NULL)) AS differing
FROM g
"""
