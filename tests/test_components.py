from __future__ import annotations

import random

from portlake.operators.components import connected_components
from portlake.operators.linkage import link_records


def _groups(spark, edges):
    df = spark.createDataFrame(edges, "x long, y long")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    found = _groups(spark, list(zip(names, names[1:])))
    assert found == dict.fromkeys(range(1000), 0)


def test_nulls_loops_repeats_and_hot_node(spark):
    edges = [(1, 1), (None, 5), (7, 6), (7, 6), (6, 7)] + [(50, n) for n in range(51, 300)]
    found = _groups(spark, edges)
    assert found == {1: 1, 6: 6, 7: 6, **dict.fromkeys(range(50, 300), 50)}
    assert _groups(spark, []) == {}


def test_records_linked_through_a_chain_of_identifiers(spark):
    rows = [(float(i), float(i // 2), f"n{(i + 1) // 2}") for i in range(70)] + [(99.0, None, None)]
    found = link_records(spark.createDataFrame(rows, "cicid double, admnum double, insnum string")).collect()
    assert {(r["group_id"], r["group_size"]) for r in found} == {(0.0, 70), (99.0, 1)}
    assert len(found) == 71
