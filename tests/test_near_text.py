"""Texts a few edits apart, and the addresses suggested for hotels without an answer, against all pairs."""

from __future__ import annotations

import random

import pytest

from geoenrich import jobs
from geoenrich.functions.text import normalize_text_value
from geoenrich.operators.geocoding import geocode_lookup_table, geocode_miss_suggestions, geocode_misses
from geoenrich.operators.near_text import near_texts
from geoenrich.sources import tables
from table_folders import table_dirs


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _altered(text: str, edits: int, chance: random.Random) -> str:
    for _ in range(edits):
        at = chance.randint(0, len(text))
        text = text[:at] + chance.choice(["", "x", "漢", "🏨"]) + text[at + chance.randint(0, 1) :]
    return text


@pytest.mark.parametrize("max_edits, common", [(1, 1), (2, 2), (2, 3), (3, 1)])
def test_near_texts_match_all_pairs(spark, max_edits, common):
    chance = random.Random(max_edits + common)
    plain = ["12 Long Street", "12 Lnog Street", "9 新宿区西新宿", "ул. Ленина 5", "🏨🏨 inn", "", "a", "ab", "ba", "abcd", "street " * 40]
    left = [(t, r) for t in plain for r in ("de", None)] + [(None, "de")]
    right = [(_altered(t, k, chance), r) for t in plain for k in range(4) for r in ("de", "fr", None)] + [(None, None), ("a", "de"), ("a", "de")]
    schema = "text string, region string"
    found = near_texts(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), max_edits, common).collect()
    want = {
        (*a, *b, _edits(a[0], b[0]))
        for a in left for b in right
        if a[0] is not None and b[0] is not None and a[1] in (None, b[1]) and _edits(a[0], b[0]) <= max_edits
    }
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_keys_are_never_broadcast(spark):
    texts = spark.createDataFrame([("12 Long Street", "de")], "text string, region string")
    assert "Broadcast" not in near_texts(texts, texts)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("data_dir", table_dirs(), ids=lambda d: d.rstrip("/").rsplit("/", 1)[-1])
def test_suggestions_match_all_pairs_of_addresses(spark, data_dir):
    hotels, gazetteer = tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir)
    ids = {}
    for row in geocode_misses(hotels, gazetteer).where("reason = 'no_candidate'").collect():
        ids.setdefault((row.address, row.country), set()).add(row.id)
    known = [(r, normalize_text_value(r.address), normalize_text_value(r.country)) for r in geocode_lookup_table(gazetteer).where("NOT any_country").collect()]
    want = set()
    for (address, country), found in ids.items():
        text, region = normalize_text_value(address), normalize_text_value(country)
        for row, near, near_region in known:
            if region in (None, near_region) and abs(len(text) - len(near)) <= 2 and (edits := _edits(text, near)) <= 2:
                want.add((address, country, row.address, row.country, edits, row.lat, row.lng, len(found)))
    found = jobs.geocode_miss_suggestions(spark, data_dir).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_a_misspelt_address_gets_the_position_of_the_right_one(spark):
    # The addresses are made up.
    hotels = spark.createDataFrame(
        [("1", "Inn", "US", "X", "12  Pelingham Way", "1", "1"), ("2", "Inn", " us", "X", "12 Pellingham Way", "1", "1")],
        "id string, name string, country string, city string, address string, latitude string, longitude string",
    )
    gazetteer = spark.createDataFrame([("12 Pellingham Way", "US", 1, 38.9, -77.0)], "address string, country string, match_rank int, lat double, lng double")
    found = {r.address: (r.n_edits, r.lat) for r in geocode_miss_suggestions(hotels, gazetteer).collect()}
    assert found == {"12  Pelingham Way": (1, 38.9), "12 Pellingham Way": (0, 38.9)}
