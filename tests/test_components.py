"""Connected components over small hand-made graphs."""

from __future__ import annotations

from geoenrich.operators.components import connected_components
from geoenrich.operators.entities import hotel_entity_clusters
from geoenrich.schemas import HOTEL_COLUMNS


def test_components_of_mixed_edges(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (9, 5), (7, 7), (8, 2), (None, 4), (2, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 8: 1, 2: 1, 1: 1}


def test_no_edges_give_no_nodes(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_chain_of_shared_addresses_is_one_cluster(spark):
    order = [0, *range(1000, 0, -1)]
    rows = []
    for k, (x, y) in enumerate(zip(order, order[1:])):
        rows += [(f"{x:05d}", f"street {k}"), (f"{y:05d}", f"street {k}")]
    hotels = spark.createDataFrame(rows, "id string, address string").selectExpr(
        *[{"id": "id", "address": "address", "country": "'XX' AS country"}.get(c, f"'x' AS {c}") for c in HOTEL_COLUMNS]
    )
    got = hotel_entity_clusters(hotels).collect()
    assert len(got) == 1001
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("00000", 1001)}
