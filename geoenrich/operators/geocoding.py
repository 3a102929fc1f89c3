"""Geocoding as joins against a table of geocoder answers (the gazetteer).

One request per row to a remote service becomes a join: the gazetteer is first
reduced to one best candidate per request, so the join with hotels can never
multiply hotel rows, and each distinct request is resolved once however many
hotels send it.

A request is (address, country). A hotel with a country is answered by the
candidates of that address in that country; a hotel without a country by the
best candidate of that address in any country. Both kinds of lookup row live in
one table, told apart by ``any_country``, so one null-safe equi-join serves both.
Ties on ``match_rank`` go to the smaller latitude, then the smaller longitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import coord_text, haversine_km, parse_coord
from geoenrich.functions.coords import haversine_sql, parse_coord_sql
from geoenrich.functions.geohash import geohash_sql
from geoenrich.functions.geohash import geohash, valid_position
from geoenrich.functions.text import normalize_text
from geoenrich.operators.cleaning import drop_na_coords
from geoenrich.operators.near_text import near_texts

LOOKUP_COLUMNS = ("address", "country", "any_country", "match_rank", "lat", "lng")


def _best(df: DataFrame, keys) -> DataFrame:
    best = F.min(F.struct("match_rank", "lat", "lng")).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, "best.match_rank", "best.lat", "best.lng")


def geocode_lookup_table(gazetteer: DataFrame) -> DataFrame:
    """One best position per (address, country) request, plus one per address for any country.

    Candidates without a position are ignored. Both groupings aggregate partially
    before their shuffle, so an address answered many times costs one row per task.
    """
    located = gazetteer.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    by_country = _best(located, ["address", "country"]).withColumn("any_country", F.lit(False))
    by_address = (
        _best(located, ["address"])
        .withColumn("country", F.lit(None).cast("string"))
        .withColumn("any_country", F.lit(True))
    )
    return by_country.select(*LOOKUP_COLUMNS).unionByName(by_address.select(*LOOKUP_COLUMNS))


def attach_geocode(hotels: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join each hotel row to its request's best candidate as ``geo_rank``, ``geo_lat``, ``geo_lng``.

    ``how="left"`` keeps every hotel row (NULL on a miss), ``"inner"`` keeps resolved
    rows and ``"left_semi"`` / ``"left_anti"`` filter without adding columns.
    A NULL address never matches.
    """
    answers = lookup.select(
        F.col("address").alias("_g_address"),
        F.col("country").alias("_g_country"),
        F.col("any_country").alias("_g_any"),
        F.col("match_rank").alias("geo_rank"),
        F.col("lat").alias("geo_lat"),
        F.col("lng").alias("geo_lng"),
    )
    cond = (
        (F.col("address") == F.col("_g_address"))
        & (F.col("country").isNull() == F.col("_g_any"))
        & F.col("country").eqNullSafe(F.col("_g_country"))
    )
    joined = hotels.join(answers, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop("_g_address", "_g_country", "_g_any")


def geocode_addresses(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every hotel row with the best geocoder position of its request, NULL on a miss."""
    return attach_geocode(hotels, geocode_lookup_table(gazetteer), "left").select(
        "id", "address", "country", "geo_rank", "geo_lat", "geo_lng"
    )


def keep_geocodable(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Hotel rows whose request has a candidate, however far it is from the stored position."""
    return attach_geocode(hotels, geocode_lookup_table(gazetteer), "left_semi")


def correct_coords(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Numeric coordinates, overwritten by the geocoded position where there is one.

    Unresolved rows keep their stored text parsed as a decimal (NULL if malformed).
    """
    geocoded = attach_geocode(hotels, geocode_lookup_table(gazetteer), "left")
    resolved = F.col("geo_lat").isNotNull()
    return geocoded.select(
        "id",
        F.when(resolved, F.col("geo_lat")).otherwise(parse_coord(F.col("latitude"))).alias("lat"),
        F.when(resolved, F.col("geo_lng")).otherwise(parse_coord(F.col("longitude"))).alias("lng"),
        resolved.alias("corrected"),
    )


def prepare_hotels(hotels: DataFrame, gazetteer: DataFrame, precision: int = 4, *, drop_missing: bool = True, keep=()) -> DataFrame:
    """The hotel side of the daily job: clean, geocode, replace the position, assign a cell.

    With ``drop_missing`` (the project's rule) rows with NULL or ``NA`` coordinates are
    dropped before geocoding; without it every row whose address resolves is kept and
    repaired. Rows without a candidate are dropped. Repeated rows stay repeated. Columns
    named in ``keep`` are carried along.
    """
    cleaned = drop_na_coords(hotels) if drop_missing else hotels
    resolved = attach_geocode(cleaned, geocode_lookup_table(gazetteer), "inner")
    return resolved.select(
        "id",
        "name",
        "country",
        "city",
        "address",
        coord_text(F.col("geo_lat")).alias("latitude"),
        coord_text(F.col("geo_lng")).alias("longitude"),
        geohash(F.col("geo_lat"), F.col("geo_lng"), precision).alias("geohash"),
        *keep,
    )


def geocode_requests(hotels: DataFrame) -> DataFrame:
    """Distinct requests of cleaned hotels, with the number of hotels that send each."""
    sent = drop_na_coords(hotels).where(F.col("address").isNotNull())
    return sent.groupBy("address", "country").agg(F.count_distinct("id").alias("n_hotels"))


def geocode_refresh_requests(hotels: DataFrame, calls: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Requests to send now: those never answered, and those whose newest answer is too old.

    ``calls`` is the log of the geocoding service. Age counts back from its latest call, so a
    rerun over the same log lists the same requests. ``reason`` is ``new``, ``failed`` or ``stale``.
    """
    history = calls.groupBy("address", "country").agg(F.max(F.when(F.col("status") == "ok", F.col("called_at"))).alias("last_answer_at"))
    history = history.select(F.col("address").alias("_address"), F.col("country").alias("_country"), "last_answer_at", F.lit(True).alias("called"))
    now = calls.agg(F.max("called_at")).scalar()
    requests = geocode_requests(hotels)
    same = (F.col("address") == F.col("_address")) & F.col("country").eqNullSafe(F.col("_country"))
    stale = F.col("last_answer_at") < now - F.make_dt_interval(F.lit(max_age_days))
    reason = F.when(F.col("called").isNull(), "new").when(F.col("last_answer_at").isNull(), "failed").when(stale, "stale")
    found = requests.join(history, same, "left").withColumn("reason", reason)
    return found.where(F.col("reason").isNotNull()).select("address", "country", "reason", "last_answer_at", "n_hotels")


def geocode_pending_requests(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct requests of cleaned hotels that no gazetteer row answers, with their hotel counts.

    Any gazetteer row answers, with or without a position. Requests without a
    country are answered by their address in any country.
    """
    requests = geocode_requests(hotels)
    asked = gazetteer.select(F.col("address").alias("_a"), F.col("country").alias("_c")).distinct()
    answered_addresses = asked.select("_a").distinct()
    with_country = requests.where(F.col("country").isNotNull()).join(
        asked, (F.col("address") == F.col("_a")) & (F.col("country") == F.col("_c")), "left_anti"
    )
    without_country = requests.where(F.col("country").isNull()).join(
        answered_addresses, F.col("address") == F.col("_a"), "left_anti"
    )
    return with_country.unionByName(without_country).select("address", "country", "n_hotels")


def geocode_misses(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct hotel rows the daily job loses, with the first reason that applies."""
    distinct_rows = hotels.select("id", "name", "country", "city", "address", "latitude", "longitude").distinct()
    flagged = attach_geocode(distinct_rows, geocode_lookup_table(gazetteer), "left")
    missing = (
        F.col("latitude").isNull() | F.col("longitude").isNull() | (F.col("latitude") == "NA") | (F.col("longitude") == "NA")
    )
    reason = (
        F.when(missing, F.lit("missing_coords"))
        .when(F.col("address").isNull(), F.lit("no_address"))
        .when(F.col("geo_lat").isNull(), F.lit("no_candidate"))
    )
    return flagged.select(
        "id", "name", "country", "city", "address", "latitude", "longitude", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def geocode_miss_suggestions(hotels: DataFrame, gazetteer: DataFrame, max_edits: int = 2) -> DataFrame:
    """Known addresses nearly equal to those of hotels that no candidate answers.

    One row for each unanswered (address, country) and answered one whose normalised
    addresses are at most ``max_edits`` characters apart and whose countries agree. Requests
    without a country are compared with answers of every country.
    """
    normal = lambda df: df.select("*", normalize_text(F.col("address")).alias("text"), normalize_text(F.col("country")).alias("region"))
    misses = (
        geocode_misses(hotels, gazetteer)
        .where(F.col("reason") == "no_candidate")
        .groupBy("address", "country")
        .agg(F.count_distinct("id").alias("n_hotels"))
    )
    misses, known = normal(misses), normal(geocode_lookup_table(gazetteer).where(~F.col("any_country")))
    near = near_texts(misses, known, max_edits)
    known = known.select(F.col("address").alias("near_address"), F.col("country").alias("near_country"), "lat", "lng", "text", "region")
    of_miss = (F.col("text") == F.col("left_text")) & F.col("region").eqNullSafe(F.col("left_region"))
    of_known = (F.col("text") == F.col("right_text")) & F.col("region").eqNullSafe(F.col("right_region"))
    found = near.join(misses, of_miss).drop("text", "region").join(known, of_known)
    return found.select("address", "country", "near_address", "near_country", "n_edits", "lat", "lng", "n_hotels")


def coord_drift(hotels: DataFrame, gazetteer: DataFrame, precision: int = 4) -> DataFrame:
    """Distance between each distinct hotel row's valid stored position and its geocoded one."""
    distinct_rows = hotels.select("id", "name", "country", "city", "address", "latitude", "longitude").distinct()
    stored = distinct_rows.select(
        "id",
        "address",
        "country",
        parse_coord(F.col("latitude")).alias("stored_lat"),
        parse_coord(F.col("longitude")).alias("stored_lng"),
    ).where(valid_position(F.col("stored_lat"), F.col("stored_lng")))
    geocoded = attach_geocode(stored, geocode_lookup_table(gazetteer), "inner")
    return geocoded.select(
        "id",
        "stored_lat",
        "stored_lng",
        "geo_lat",
        "geo_lng",
        haversine_km(F.col("stored_lat"), F.col("stored_lng"), F.col("geo_lat"), F.col("geo_lng")).alias("drift_km"),
        F.coalesce(
            geohash(F.col("stored_lat"), F.col("stored_lng"), precision)
            == geohash(F.col("geo_lat"), F.col("geo_lng"), precision),
            F.lit(False),
        ).alias("same_cell"),
    )


def gazetteer_conflicts(gazetteer: DataFrame, min_km: float = 5.0) -> DataFrame:
    """Requests whose positioned candidates lie more than ``min_km`` from the request's best one.

    A request is (address, country), a NULL country being one request of its own.
    Every positioned candidate is measured against the best candidate of its
    request (the lookup's rule: rank, then latitude, then longitude), so no pairs
    of candidates are built: one join to one row per request, then one
    aggregation. Repeated identical candidates count each time.
    """
    located = gazetteer.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    best = _best(located, ["address", "country"]).select(
        F.col("address").alias("_b_address"),
        F.col("country").alias("_b_country"),
        F.col("lat").alias("best_lat"),
        F.col("lng").alias("best_lng"),
    )
    cond = (F.col("address") == F.col("_b_address")) & F.col("country").eqNullSafe(F.col("_b_country"))
    measured = located.join(best, cond).withColumn(
        "dist_km", haversine_km(F.col("best_lat"), F.col("best_lng"), F.col("lat"), F.col("lng"))
    )
    per_request = measured.groupBy("address", "country", "best_lat", "best_lng").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count(F.when(F.col("dist_km") > F.lit(min_km), True)).alias("n_far"),
        F.max("dist_km").alias("max_km"),
    )
    return per_request.where(F.col("max_km") > F.lit(min_km)).select(
        "address", "country", "n_candidates", "n_far", "best_lat", "best_lng", "max_km"
    )


# Reference SQL: the same results stated independently in plain SQL over tables named
# hotels and gazetteer, used by the tests to check the operators above.


GEOCODE_LOOKUP_SQL = """
SELECT address, country, any_country, match_rank, lat, lng FROM (
  SELECT address, country, false AS any_country, match_rank, lat, lng,
         row_number() OVER (PARTITION BY address, country ORDER BY match_rank, lat, lng) AS pick
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL
) WHERE pick = 1
UNION ALL
SELECT address, NULL AS country, true AS any_country, match_rank, lat, lng FROM (
  SELECT address, match_rank, lat, lng,
         row_number() OVER (PARTITION BY address ORDER BY match_rank, lat, lng) AS pick
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL
) WHERE pick = 1
"""



def geocoded_hotels_sql(source: str = "hotels") -> str:
    """Hotel rows of ``source`` with their best candidate (NULL on a miss), as SQL."""
    return f"""
SELECT h.*, l.match_rank AS geo_rank, l.lat AS geo_lat, l.lng AS geo_lng
FROM {source} h LEFT JOIN ({GEOCODE_LOOKUP_SQL}) l
  ON h.address = l.address
 AND ((h.country IS NULL AND l.any_country) OR (NOT l.any_country AND h.country = l.country))
"""


def prepared_hotels_sql(source: str = "hotels", *, drop_missing: bool = True) -> str:
    """Prepared hotel rows of ``source`` as SQL; ``drop_missing`` applies the NULL/'NA' rule first."""
    clean = (
        "latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 'NA' AND longitude <> 'NA' AND "
        if drop_missing
        else ""
    )
    return f"""
SELECT id, name, country, city, address,
       CAST(geo_lat AS VARCHAR) AS latitude, CAST(geo_lng AS VARCHAR) AS longitude,
       {geohash_sql('geo_lat', 'geo_lng')} AS geohash
FROM ({geocoded_hotels_sql(source)})
WHERE {clean}geo_lat IS NOT NULL
"""


GEOCODED_HOTELS_SQL = geocoded_hotels_sql()
PREPARED_HOTELS_SQL = prepared_hotels_sql()

GEOCODE_ADDRESSES_SQL = f"SELECT id, address, country, geo_rank, geo_lat, geo_lng FROM ({GEOCODED_HOTELS_SQL})"

KEEP_GEOCODABLE_SQL = f"""
SELECT id, name, country, city, address, latitude, longitude FROM ({GEOCODED_HOTELS_SQL})
WHERE geo_lat IS NOT NULL
"""

CORRECT_COORDS_SQL = f"""
SELECT id,
       CASE WHEN geo_lat IS NOT NULL THEN geo_lat ELSE {parse_coord_sql('latitude')} END AS lat,
       CASE WHEN geo_lat IS NOT NULL THEN geo_lng ELSE {parse_coord_sql('longitude')} END AS lng,
       geo_lat IS NOT NULL AS corrected
FROM ({GEOCODED_HOTELS_SQL})
"""

GEOCODE_PENDING_REQUESTS_SQL = """
SELECT address, country, count(DISTINCT id) AS n_hotels
FROM hotels h
WHERE address IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude <> 'NA' AND longitude <> 'NA'
  AND NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.address = h.address
                  AND (h.country IS NULL OR g.country = h.country))
GROUP BY address, country
"""

GEOCODE_REFRESH_REQUESTS_SQL = """
WITH requests AS (
  SELECT address, country, count(DISTINCT id) AS n_hotels FROM hotels
  WHERE address IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 'NA' AND longitude <> 'NA'
  GROUP BY address, country
),
matched AS (
  SELECT r.address, r.country, r.n_hotels, count(c.call_id) AS n_calls, max(c.called_at) FILTER (WHERE c.status = 'ok') AS last_answer_at
  FROM requests r LEFT JOIN geocode_calls c ON r.address = c.address AND r.country IS NOT DISTINCT FROM c.country
  GROUP BY r.address, r.country, r.n_hotels
)
SELECT address, country, CASE WHEN n_calls = 0 THEN 'new' WHEN last_answer_at IS NULL THEN 'failed' ELSE 'stale' END AS reason,
       last_answer_at, n_hotels
FROM matched
WHERE last_answer_at IS NULL OR last_answer_at < (SELECT max(called_at) FROM geocode_calls) - INTERVAL 720 HOUR
"""

GEOCODE_MISSES_SQL = f"""
WITH d AS (SELECT DISTINCT id, name, country, city, address, latitude, longitude FROM hotels),
g AS (
  SELECT d.*, l.lat AS geo_lat FROM d LEFT JOIN ({GEOCODE_LOOKUP_SQL}) l
    ON d.address = l.address
   AND ((d.country IS NULL AND l.any_country) OR (NOT l.any_country AND d.country = l.country))
)
SELECT * FROM (
  SELECT id, name, country, city, address, latitude, longitude,
         CASE WHEN latitude IS NULL OR longitude IS NULL OR latitude = 'NA' OR longitude = 'NA' THEN 'missing_coords'
              WHEN address IS NULL THEN 'no_address'
              WHEN geo_lat IS NULL THEN 'no_candidate' END AS reason
  FROM g
) WHERE reason IS NOT NULL
"""

COORD_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT id, name, country, city, address, latitude, longitude FROM hotels),
s AS (
  SELECT id, address, country, {parse_coord_sql('latitude')} AS stored_lat, {parse_coord_sql('longitude')} AS stored_lng FROM d
),
v AS (SELECT * FROM s WHERE stored_lat BETWEEN -90 AND 90 AND stored_lng BETWEEN -180 AND 180)
SELECT v.id, stored_lat, stored_lng, l.lat AS geo_lat, l.lng AS geo_lng,
       {haversine_sql('stored_lat', 'stored_lng', 'l.lat', 'l.lng')} AS drift_km,
       coalesce({geohash_sql('stored_lat', 'stored_lng')} = {geohash_sql('l.lat', 'l.lng')}, false) AS same_cell
FROM v JOIN ({GEOCODE_LOOKUP_SQL}) l
  ON v.address = l.address
 AND ((v.country IS NULL AND l.any_country) OR (NOT l.any_country AND v.country = l.country))
"""

HOTELS_INGEST_SQL = """
SELECT id, name, country, city, address, latitude, longitude, CAST(NULL AS VARCHAR) AS geohash FROM hotels
"""

GAZETTEER_CONFLICTS_SQL = f"""
WITH located AS (SELECT * FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL),
best AS (
  SELECT address, country, lat AS best_lat, lng AS best_lng FROM (
    SELECT *, row_number() OVER (PARTITION BY address, country ORDER BY match_rank, lat, lng) AS pick FROM located
  ) WHERE pick = 1
),
measured AS (
  SELECT l.address, l.country, b.best_lat, b.best_lng,
         {haversine_sql('b.best_lat', 'b.best_lng', 'l.lat', 'l.lng')} AS dist_km
  FROM located l JOIN best b ON l.address = b.address AND l.country IS NOT DISTINCT FROM b.country
)
SELECT address, country, count(*) AS n_candidates, count(*) FILTER (WHERE dist_km > 5.0) AS n_far,
       best_lat, best_lng, max(dist_km) AS max_km
FROM measured GROUP BY address, country, best_lat, best_lng HAVING max(dist_km) > 5.0
"""
