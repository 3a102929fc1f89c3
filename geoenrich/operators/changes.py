"""The hotel change feed: current rows, version history, lateness and activity.

Changes are identified by ``seq``; re-delivered copies share it and count once.
The change that decides a hotel's state is its last by ``changed_at``, ties
broken by the larger ``seq`` — never the last delivered. Finding it is one
``max(struct(...))`` aggregation per hotel, which combines partially on the map
side, so a hotel with very many changes costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.schemas import HOTEL_COLUMNS

_FIELDS = HOTEL_COLUMNS[1:]

# Rows per block when a running maximum is computed in two levels (see ``max_before``).
SCAN_BLOCK = 1 << 20


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` with ``op`` upper-cased."""
    return changes.dropDuplicates(["seq"]).withColumn("op", F.upper(F.col("op")))


def last_changes(changes: DataFrame) -> DataFrame:
    """Each hotel's deciding change: the last by ``changed_at``, then by ``seq``."""
    last = F.max(F.struct("changed_at", "seq", "op", *_FIELDS)).alias("last")
    return dedupe_changes(changes).groupBy("hotel_id").agg(last).select("hotel_id", "last.*")


def hotels_current(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """The hotel list with the change feed merged in by id (upserts and deletes).

    Ids without changes keep each of their distinct rows; an id whose last change
    is an insert or update becomes that one row; a deleted id disappears.
    """
    last = last_changes(changes)
    unchanged = (
        hotels.select(*HOTEL_COLUMNS)
        .distinct()
        .join(last.select(F.col("hotel_id").alias("id")), "id", "left_anti")
    )
    upserted = last.where(F.col("op") != "D").select(F.col("hotel_id").alias("id"), *_FIELDS)
    return unchanged.unionByName(upserted)


def hotels_latest_capture(captures: DataFrame) -> DataFrame:
    """The current hotel list from captured rows: the newest capture of each id, as it was given.

    Ties in time go to the larger ``capture_id``, so the order of delivery never matters.
    ``n_older`` counts the id's other captures; copies with one ``capture_id`` count once.
    """
    newest = F.max(F.struct("captured_at", "capture_id", *_FIELDS)).alias("newest")
    per_id = captures.dropDuplicates(["capture_id"]).groupBy("id").agg(newest, (F.count(F.lit(1)) - 1).alias("n_older"))
    return per_id.select("id", *[f"newest.{c}" for c in _FIELDS], "newest.captured_at", "n_older")


def hotels_history(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every hotel with its validity interval.

    Base rows of the hotel list are versions without ``seq`` or ``valid_from`` that
    end at the id's first change. Each insert or update is a version from its
    ``changed_at`` to the next change of the id, whatever that change is.
    """
    ch = dedupe_changes(changes)
    order = Window.partitionBy("hotel_id").orderBy("changed_at", "seq")
    with_next = ch.withColumn("valid_to", F.lead("changed_at").over(order))
    versions = with_next.where(F.col("op") != "D").select(
        F.col("hotel_id").alias("id"),
        "seq",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        *_FIELDS,
    )
    first = ch.groupBy("hotel_id").agg(F.min(F.struct("changed_at", "seq")).alias("first")).select(
        F.col("hotel_id").alias("id"), F.col("first.changed_at").alias("valid_to")
    )
    base = (
        hotels.select(*HOTEL_COLUMNS)
        .distinct()
        .join(first, "id", "left")
        .select(
            "id",
            F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("timestamp_ntz").alias("valid_from"),
            "valid_to",
            *_FIELDS,
        )
    )
    out = base.unionByName(versions)
    return out.select(
        "id", "seq", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *_FIELDS
    )


def max_before(df: DataFrame, order_col: str, value_col: str, group_cols=(), block: int = SCAN_BLOCK) -> DataFrame:
    """Adds ``prior_max``: the maximum of ``value_col`` over rows of the same group with a smaller ``order_col``.

    A single window ordered over a whole group would put that group in one task.
    Instead rows are cut into blocks of ``block`` consecutive order values: a
    window inside each block handles rows of the block, and a second window over
    one row per (group, block) carries the maximum of all earlier blocks. Neither
    window holds more than ``block`` rows, or one row per block, whatever the skew.
    """
    groups = list(group_cols)
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    in_block = Window.partitionBy(*groups, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_in_block", F.max(value_col).over(in_block))
    per_block = blocked.groupBy(*groups, "_block").agg(F.max(value_col).alias("_block_max"))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*groups, "_block", F.max("_block_max").over(earlier).alias("_earlier"))
    joined = blocked.join(carried, [*groups, "_block"])
    return joined.withColumn("prior_max", F.greatest("_in_block", "_earlier")).drop("_block", "_in_block", "_earlier")


def late_changes(changes: DataFrame) -> DataFrame:
    """How far each change's ``changed_at`` lies behind changes delivered before it, in microseconds."""
    ch = dedupe_changes(changes).select("seq", "hotel_id", "changed_at")
    overall = max_before(ch, "seq", "changed_at").withColumnRenamed("prior_max", "before_all")
    per_hotel = max_before(overall, "seq", "changed_at", ["hotel_id"]).withColumnRenamed("prior_max", "before_hotel")
    behind = F.when(
        F.col("before_all") > F.col("changed_at"),
        F.expr("timestampdiff(MICROSECOND, changed_at, before_all)"),
    ).otherwise(F.lit(0))
    return per_hotel.select(
        "seq",
        "hotel_id",
        "changed_at",
        behind.cast("bigint").alias("behind_us"),
        F.coalesce(F.col("before_hotel") > F.col("changed_at"), F.lit(False)).alias("late_for_hotel"),
    )


def hotel_change_counts(changes: DataFrame) -> DataFrame:
    """Changes and distinct hotels per day of ``changed_at`` and operation."""
    per_hotel = (
        dedupe_changes(changes)
        .groupBy(F.date_format("changed_at", "yyyy-MM-dd").alias("change_date"), "op", "hotel_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_hotel.groupBy("change_date", "op").agg(
        F.sum("n").alias("n_changes"), F.count(F.lit(1)).alias("n_hotels")
    )


# Reference SQL over tables named hotels and hotel_changes.

_CHANGES_SQL = """
SELECT seq, hotel_id, upper(op) AS op, changed_at, name, country, city, address, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM hotel_changes) WHERE copy = 1
"""

HOTELS_CURRENT_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY changed_at DESC, seq DESC) AS pick FROM ch
  ) WHERE pick = 1
)
SELECT DISTINCT id, name, country, city, address, latitude, longitude FROM hotels
WHERE id NOT IN (SELECT hotel_id FROM last)
UNION ALL
SELECT hotel_id AS id, name, country, city, address, latitude, longitude FROM last WHERE op <> 'D'
"""

HOTELS_LATEST_CAPTURE_SQL = """
WITH captures AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY capture_id) AS copy FROM hotel_captures) WHERE copy = 1)
SELECT id, name, country, city, address, latitude, longitude, captured_at, n - 1 AS n_older
FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS n, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, capture_id DESC) AS pick FROM captures
) WHERE pick = 1
"""

HOTELS_HISTORY_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
ordered AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY hotel_id ORDER BY changed_at, seq) AS next_at,
         row_number() OVER (PARTITION BY hotel_id ORDER BY changed_at, seq) AS pos
  FROM ch
),
versions AS (
  SELECT hotel_id AS id, seq, changed_at AS valid_from, next_at AS valid_to,
         name, country, city, address, latitude, longitude
  FROM ordered WHERE op <> 'D'
),
base AS (
  SELECT DISTINCT h.id, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS valid_from, f.changed_at AS valid_to,
         h.name, h.country, h.city, h.address, h.latitude, h.longitude
  FROM hotels h LEFT JOIN (SELECT hotel_id, changed_at FROM ordered WHERE pos = 1) f ON h.id = f.hotel_id
)
SELECT id, seq, valid_from, valid_to, valid_to IS NULL AS is_current, name, country, city, address, latitude, longitude
FROM (SELECT * FROM base UNION ALL SELECT * FROM versions)
"""

LATE_CHANGES_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
b AS (
  SELECT seq, hotel_id, changed_at,
         max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_all,
         max(changed_at) OVER (PARTITION BY hotel_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_hotel
  FROM ch
)
SELECT seq, hotel_id, changed_at,
       CASE WHEN before_all > changed_at THEN epoch_us(before_all) - epoch_us(changed_at) ELSE 0 END AS behind_us,
       coalesce(before_hotel > changed_at, false) AS late_for_hotel
FROM b
"""

HOTEL_CHANGE_COUNTS_SQL = f"""
WITH ch AS ({_CHANGES_SQL})
SELECT strftime(changed_at, '%Y-%m-%d') AS change_date, op, count(*) AS n_changes, count(DISTINCT hotel_id) AS n_hotels
FROM ch GROUP BY 1, 2
"""
