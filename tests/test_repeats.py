"""Removing copies and picking versions while rows without either stay where they are."""

from __future__ import annotations

import random

import pytest

from portlake.operators import repeats

NAN = float("nan")


@pytest.fixture
def made_up(spark):
    pick = random.Random(4)
    rows = [(float(n), f"f{n % 3}", pick.choice([None, NAN, -0.0, 1.5])) for n in range(3000)]
    rows += rows[:40] + [(0.0, "f0", 7.0), (-0.0, "f0", 7.0), (None, None, 1.0), (None, None, 1.0), (NAN, "f", NAN), (NAN, "f", NAN)]
    return spark.createDataFrame(rows, "id double, file string, value double").repartition(5).cache()


def test_distinct_rows_with_few_copies(made_up):
    found, expected = repeats.distinct(made_up, ["id", "file"]), made_up.distinct()
    assert found.count() == expected.count()
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_rows_without_copies_are_not_brought_together(made_up):
    alone, others = repeats.split(made_up, ["id", "file"], repeats.repeated_keys(["id", "file"], made_up))
    assert alone.count() + others.count() == made_up.count()
    assert 86 <= others.count() < 120
    assert alone.select("id", "file").distinct().count() == alone.count()


def test_keys_that_another_table_has_count_as_repeated(spark):
    here, there = spark.range(100).selectExpr("id k"), spark.range(90, 200).selectExpr("id k")
    alone, others = repeats.split(here, ["k"], repeats.repeated_keys(["k"], here, there))
    assert {r.k for r in others.collect()} >= set(range(90, 100))
    assert alone.union(others).count() == 100
