"""Looping texts and shards against plain versions of themselves, source distances against SQL."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from portlake.llm import periodic, sharding, source_divergence
from portlake.storage import fresh_dir
from texts import data_dir, rows


def plain_runs(values: list) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(values) // 3 + 1):
        start = 0
        for end in range(period, len(values) + 1):
            if end == len(values) or values[end] != values[end - period]:
                if end - start >= max(24, 3 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_plain_search():
    pick, found = random.Random(3), 0
    for _ in range(400):
        letters, values = pick.choice([1, 2, 3, 50]), []
        while len(values) < pick.randrange(400):
            base = [pick.randrange(letters) for _ in range(pick.randint(1, 60))]
            if pick.random() < 0.5:  # a period that itself holds repetitions
                base = (base[:5] * 9 + base)[:pick.randint(1, 60)]
            values += (base * 8)[:pick.randint(1, 8 * len(base))]
        runs = plain_runs(values)
        assert list(map(tuple, periodic.find_runs(np.array(values, np.int64)).tolist())) == runs
        found += len(runs)
    assert found > 1000


def test_runs_and_collapsed_texts(spark):
    chorus = "la la land " * 12
    given = [*rows(), (200, f"start {chorus}end"), (201, f"start {chorus}end"), (202, "x " * 23), (203, "x\n" * 24), (None, "y " * 30)]
    table = spark.createDataFrame(given, "doc_id long, text string").selectExpr("*", "'old' runs")
    found = periodic.collapse_runs(table).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(given)
    for row in found:
        words = periodic.WORD.findall(row.text or "")
        if len(words) < 1000:
            runs = plain_runs(words)
            assert [tuple(r) for r in row.runs] == runs
            gone = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    collapsed = {r.doc_id: r.collapsed for r in found}
    assert collapsed[200] == collapsed[201] == "start la la land end"
    assert (collapsed[202], collapsed[203]) == ("x " * 22 + "x", "x")


@pytest.fixture(scope="module")
def repeated(spark):
    """One row makes up most of the table; its columns are named like the results."""
    made = [(i, t, "s", 1) for i, t in rows()] + [(7, "the same text again", None, None)] * 3000
    return spark.createDataFrame(made, "doc_id long, text string, `slot` string, `a.b` int").repartition(5)


def test_shards_hold_every_row_once_in_random_order(spark, repeated):
    path, again = fresh_dir(spark, "shuffled"), fresh_dir(spark, "shuffled")
    table = spark.read.parquet(written(spark, repeated))
    sharding.write_shuffled(table, path, seed=1, bucket_bytes=1 << 16)
    sharding.write_shuffled(table, again, seed=1, bucket_bytes=1 << 16)
    for shards in (1, 7, 16):
        found = sharding.read_shards(spark, path, shards).collect()
        assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in table.collect())
        sizes = Counter(r.shard for r in found)
        assert len(sizes) == shards and max(sizes.values()) - min(sizes.values()) <= 1
        assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
        assert {(r.shard, r.slot, r.doc_id) for r in found} == {
            (r.shard, r.slot, r.doc_id) for r in sharding.read_shards(spark, again, shards).collect()}
    buckets = [r["count"] for r in spark.read.parquet(path).groupBy("bucket").count().collect()]
    assert len(buckets) > 8 and max(buckets) < 3 * sum(buckets) / len(buckets)


def written(spark, table) -> str:
    path = fresh_dir(spark, "given")
    table.write.parquet(path)
    return path


def test_order_does_not_depend_on_the_order_before(spark):
    """Neighbours end up far apart, and every part of the input in every shard."""
    path = fresh_dir(spark, "shuffled")
    sharding.write_shuffled(spark.range(20_000).withColumn("text", F.lit("x")), path)
    found = sharding.read_shards(spark, path, 4).orderBy("shard", "slot").collect()
    ids = np.array([r.id for r in found])
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.03
    assert np.mean(np.abs(np.diff(ids)) < 100) < 0.03
    quarters = np.bincount(4 * (np.arange(len(ids)) // 5000) + ids // 5000)
    assert quarters.min() > 1100 and quarters.max() < 1400


def test_an_empty_table_has_no_shards(spark):
    path = fresh_dir(spark, "shuffled")
    sharding.write_shuffled(spark.createDataFrame([], "doc_id long, text string"), path)
    assert sharding.read_shards(spark, path, 16).count() == 0


def sql_divergence(con: duckdb.DuckDBPyConnection) -> list[tuple]:
    return sorted(con.sql(source_divergence.DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_distances_match_sql(spark, folder):
    file = f"{data_dir(folder)}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{file}'")
    assert sorted(map(tuple, source_divergence.divergence(spark.read.parquet(file)).collect())) == sql_divergence(con)


def test_source_distances_of_odd_rows(spark):
    """Copies across sources, sources without terms, a language without vocabulary, and no rows."""
    words = ["Ähre", "fig", "FIG", "ähre", "oat", "rye\x00", "日本", "nut2nut", ""]
    made = [(lang, source, " ".join(words[i % 9:i % 9 + 1 + i % 4]), 1) for i in range(300)
            for lang, source in [(None, "a"), ("", f"s{i % 3}"), ("x", "a" if i % 2 else None)]]
    made += [("x", "mute", None, 1), ("x", "mute", " 12 ", 1), ("y", "a", "rare", 1), ("y", "b", "words", 1)] + [("x", "b", "fig fig", 1)] * 500
    table = spark.createDataFrame(made, "lang string, source string, text string, term int")
    con = duckdb.connect()
    con.register("documents", table.select("lang", "source", "text").toArrow())
    found = sorted(map(tuple, source_divergence.divergence(table).collect()))
    assert found == sql_divergence(con) and ("y", "a", "pair", "b", 0, 1) in found
    assert source_divergence.divergence(table.limit(0)).count() == 0
