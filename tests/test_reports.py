"""Jobs without a plain-SQL statement, checked against brute force in Python on the small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from table_folders import table_dirs
from geoenrich import jobs
from geoenrich.functions.text import normalize_text_value
from geoenrich.sources import tables

DIRS = table_dirs()
IDS = [d.rstrip("/").rsplit("/", 1)[-1] for d in DIRS]


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_approx_temperature_quantiles_are_within_their_rank_error(spark, data_dir):
    per_date = defaultdict(list)
    for r in jobs.readings(spark, data_dir).select("wthr_date", "avg_tmpr_c").collect():
        per_date[r.wthr_date].append(r.avg_tmpr_c)
    got = {r.wthr_date: r for r in jobs.approx_temperature_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per_date)
    for date, values in per_date.items():
        values.sort()
        n = len(values)
        row = got[date]
        assert row.n_readings == n
        for q, value in ((0.5, row.p50_c), (0.9, row.p90_c)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (date, q, value)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_weather_sample_is_a_reproducible_sub_multiset_of_the_right_size(spark, data_dir):
    all_rows = Counter(tuple(r) for r in tables.weather(spark, data_dir).collect())
    first = [tuple(r) for r in jobs.weather_sample(spark, data_dir).collect()]
    again = [tuple(r) for r in jobs.weather_sample(spark, data_dir).collect()]
    assert sorted(first, key=repr) == sorted(again, key=repr)
    assert not Counter(first) - all_rows
    n, f = sum(all_rows.values()), 0.01
    assert abs(len(first) - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 5


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_chain_sizes(spark, data_dir):
    ids, countries, spellings = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in tables.hotels(spark, data_dir).collect():
        if r.name is None:
            continue
        key = normalize_text_value(r.name)
        ids[key].add(r.id)
        spellings[key].add(r.name)
        if r.country is not None:
            countries[key].add(normalize_text_value(r.country))
    want = {k: (len(ids[k]), len(countries[k]), len(spellings[k])) for k in ids}
    got = {r.norm_name: (r.n_ids, r.n_countries, r.n_spellings) for r in jobs.chain_sizes(spark, data_dir).collect()}
    assert got == want


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_hotel_entity_clusters_are_the_connected_components(spark, data_dir):
    rows = tables.hotels(spark, data_dir).collect()
    nodes = {r.id for r in rows}
    by_key = defaultdict(set)
    for r in rows:
        a, c = normalize_text_value(r.address), normalize_text_value(r.country)
        if a is not None and c is not None:
            by_key[(a, c)].add(r.id)
    links = [(min(g), other) for g in by_key.values() for other in g]
    want = _components(nodes, links)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in jobs.hotel_entity_clusters(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_adaptive_cells_follow_the_splitting_rule(spark, data_dir):
    from pyspark.sql import functions as F

    from geoenrich.functions.coords import parse_coord
    from geoenrich.functions.geohash import geohash

    prepared = jobs.prepared_hotels(spark, data_dir).distinct()
    cells = [
        r[0]
        for r in prepared.select(geohash(parse_coord(F.col("latitude")), parse_coord(F.col("longitude")), 8)).collect()
        if r[0] is not None
    ]
    max_hotels, max_precision = 100, 8
    want = {}
    pending = sorted({c[:1] for c in cells})
    while pending:
        cell = pending.pop()
        n = sum(1 for c in cells if c.startswith(cell))
        if n > max_hotels and len(cell) < max_precision:
            pending.extend(sorted({c[: len(cell) + 1] for c in cells if c.startswith(cell)}))
        else:
            want[cell] = (len(cell), n)
    got = {r.geohash: (r.precision, r.n_hotels) for r in jobs.adaptive_cells(spark, data_dir).collect()}
    assert got == want
    assert sum(n for _, n in got.values()) == len(cells)


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_daily_weather_by_normalised_name(spark, data_dir):
    pairs = {
        (normalize_text_value(r.name), r.geohash)
        for r in jobs.prepared_hotels(spark, data_dir).collect()
        if r.geohash is not None
    }
    names_by_cell = defaultdict(set)
    for name, cell in pairs:
        names_by_cell[cell].add(name)
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for r in jobs.readings(spark, data_dir).select("geohash", "year", "month", "day", "avg_tmpr_c", "lat").collect():
        for name in names_by_cell.get(r.geohash, ()):
            s = sums[(r.year, r.month, r.day, name, r.geohash)]
            s[0] += 1
            s[1] += r.avg_tmpr_c
            s[2] += r.lat
    got = {
        (r.year, r.month, r.day, r.norm_name, r.geohash): (r.avg_tmpr_c, r.avg_lat)
        for r in jobs.hotel_weather_daily_normalized(spark, data_dir).collect()
    }
    assert set(got) == set(sums)
    for key, (n, c, lat) in sums.items():
        assert got[key][0] == pytest.approx(c / n, rel=1e-9, abs=1e-9)
        assert got[key][1] == pytest.approx(lat / n, rel=1e-9, abs=1e-9)


def test_readings_are_dealt_out_before_their_copies_are_counted(spark, small_dir):
    plan = jobs.weather_dedup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]
