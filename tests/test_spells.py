"""Warm spells against a search through single cells and days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from geoenrich import jobs
from geoenrich.functions.geohash import GEOHASH_ALPHABET
from geoenrich.operators.spells import regional_warm_spells
from table_folders import table_dirs


def _place(geohash: str) -> tuple[int, int]:
    bits = "".join(f"{GEOHASH_ALPHABET.index(c):05b}" for c in geohash)
    return int(bits[::2], 2), int(bits[1::2], 2)


def _plain_spells(prepared, readings, threshold=25.0):
    sums = defaultdict(list)
    for row in readings.collect():
        try:
            day = dt.datetime.strptime(row.wthr_date or "", "%Y-%m-%d").toordinal() if len(row.wthr_date or "") == 10 else None
        except ValueError:
            day = None
        if day:
            sums[row.geohash, day].append(row.avg_tmpr_c)
    warm = {key: mean for key, values in sums.items() if (mean := round(sum(values) / len(values), 6)) >= threshold}
    at = {(*_place(cell), day): (cell, day) for cell, day in warm}
    hotels = defaultdict(set)
    for row in prepared.collect():
        hotels[row.geohash].add(row.id)
    found, left = [], set(at)
    while left:
        spell, front = [], [left.pop()]
        while front:
            x, y, day = place = front.pop()
            spell.append(at[place])
            near = {((x + i) % 1024, y + j, day + k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)} & left
            left -= near
            front += near
        days, cells = {day for _, day in spell}, {cell for cell, _ in spell}
        date = lambda day: dt.date.fromordinal(day).isoformat()
        start = min(cell for cell, day in spell if day == min(days))
        ids = set().union(*(hotels[cell] for cell in cells))
        found.append((date(min(days)), start, date(max(days)), len(cells), len(spell), max(warm[key] for key in spell), len(ids)))
    return sorted(found)


def _same(found, want):
    found = sorted(map(tuple, found.collect()))
    assert [r[:5] + r[6:] for r in found] == [r[:5] + r[6:] for r in want]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in want], abs=1e-5)


@pytest.mark.parametrize("data_dir", table_dirs(), ids=lambda d: d.rstrip("/").rsplit("/", 1)[-1])
def test_spells_match_a_search_through_cell_days(spark, data_dir):
    want = _plain_spells(jobs.prepared_hotels(spark, data_dir), jobs.readings(spark, data_dir))
    assert want
    _same(jobs.regional_warm_spells(spark, data_dir), want)


def test_a_spell_crosses_the_date_line_and_the_days_between_runs(spark):
    from geoenrich.operators.spatial import valid_readings

    day = lambda lat, lng, date, c: (lng, lat, 80.0, c, date, "2026", "8", "1")
    rows = [day(0.1, 179.9, "2026-08-01", 30.0), day(0.1, -179.9, "2026-08-02", 26.0), day(0.1, 179.9, "2026-08-03", 25.0)]
    rows += [day(0.1, 179.9, "2026-08-06", 25.0), day(0.1, 179.9, "2026-08-32", 40.0), day(89.9, 0.1, "2026-08-01", 25.0), day(-89.9, 0.1, "2026-08-01", 25.0)]
    rows += [day(40.0, 9.0, "2026-08-01", 24.0), day(40.0, 9.0, "2026-08-01", 25.9)]
    weather = spark.createDataFrame(rows, "lng double, lat double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string, year string, month string, day string")
    hotels = spark.createDataFrame([("1", "xbpb"), ("1", "8000"), ("2", "8000"), ("3", None)], "id string, geohash string")
    readings = valid_readings(weather)
    want = _plain_spells(hotels, readings)
    assert [r[4] for r in want] == [1, 1, 3, 1]
    _same(regional_warm_spells(hotels, readings), want)
    assert regional_warm_spells(hotels, readings.limit(0)).count() == 0
