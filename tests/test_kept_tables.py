"""Tables kept up to date batch by batch: counts that follow revisions, repeated loads and replays."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from portlake import schemas
from portlake.kept_tables import KeptTable, current_table, new_versions, upsert_arrivals
from portlake.operators import tables, timeseries
from portlake.plans.inputs import Inputs
from portlake.storage import fresh_dir
from portlake.streaming import arrivals as streams


def arrivals(spark, rows: list[tuple]):
    """Made-up arrivals of (cicid, port, day, state, file)."""
    table = spark.createDataFrame(rows, "cicid double, i94port string, arrdate double, i94addr string, source_file string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ARRIVALS if f.name not in table.columns]
    return table.select("*", *missing).select(*schemas.ARRIVALS.names)


def test_snapshots_merge_batches_and_replays_replace_them(spark):
    def summed(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table = KeptTable(spark, fresh_dir(spark, "kept"), schemas.T.StructType().add("k", "string").add("n", "long"), summed, snapshot_every=3)
    assert table.read().count() == 0 and table.next_batch() == 0
    expected: Counter = Counter()
    for batch in range(7):
        rows = [(k, batch + 1) for k in "abc"[:1 + batch % 3]]
        for given in ([("a", 100)], rows):  # the first try failed halfway and runs again
            table.add(spark.createDataFrame(given, "k string, n long"), batch)
        expected.update(dict(rows))
        assert dict(table.read().collect()) == expected
    assert table.next_batch() == 7
    assert dict(table.read(before=2).collect()) == {"a": 3, "b": 2}


def test_loading_again_changes_nothing(spark, sf_tiny):
    given, table = Inputs(spark, sf_tiny).arrivals, current_table(spark, fresh_dir(spark, "current"))
    parts = [given.where("i94mon > 6"), given.where("i94mon <= 6"), given]
    for part in parts[:2]:
        upsert_arrivals(part, table)
    expected = tables.current_records(given, schemas.ARRIVALS.names)
    assert table.read().exceptAll(expected).count() == expected.exceptAll(table.read()).count() == 0
    assert new_versions(parts[2], table, table.next_batch()).count() == 0


@pytest.fixture
def counted(spark):
    """Starts the counts over a folder, and returns it with what was counted."""
    landing, root, checkpoint = (fresh_dir(spark, n) for n in ("landing", "counts", "checkpoint"))

    def land(rows: list[tuple]) -> tuple[dict, dict]:
        arrivals(spark, rows).write.mode("append").parquet(landing)
        streams.start_counts(streams.arrival_stream(spark, landing), root, checkpoint).awaitTermination()
        ports = {(r.port_code, r.arrival_date): r.arrivals for r in streams.port_daily_counts(spark, root).collect()}
        return ports, {r.state_code: tuple(r)[1:] for r in streams.state_running_totals(spark, root).collect()}
    return land


def test_counts_follow_revisions_in_any_order(spark, counted):
    pick, landed = random.Random(6), []
    for _ in range(4):
        new = [(float(pick.randrange(25)), pick.choice(["A", "B", None]), float(pick.randrange(3)), pick.choice(["NY", None]),
                f"m{pick.choice(['', '_r1', '_r2', '_r10'])}.sas7bdat") for _ in range(20)]
        new = list({(r[0], r[4]): r for r in new if (r[0], r[4]) not in {(x[0], x[4]) for x in landed}}.values())
        landed += new
        ports, states = counted(new + new[:5] + landed[:5])
        current = tables.current_records(arrivals(spark, landed))
        assert ports == {(r.port_code, r.arrival_date): r.arrivals for r in timeseries.daily_arrivals_by_port(current).collect()}
        rows = current.collect()
        assert {s: v[:2] for s, v in states.items()} == {
            s: (sum(r.i94addr == s for r in rows), len({r.i94port for r in rows if r.i94addr == s} - {None})) for s in {r.i94addr for r in rows}}


def test_counts_read_only_the_columns_they_need(spark):
    landing, root, checkpoint = (fresh_dir(spark, n) for n in ("landing", "counts", "checkpoint"))
    # Made up for the test: a column that cannot be read as what it is declared to be.
    unreadable = arrivals(spark, [(1.0, "A", 1.0, "NY", "m.sas7bdat")]).withColumn("biryear", F.lit("text"))
    unreadable.write.parquet(landing)
    streams.start_counts(streams.arrival_stream(spark, landing), root, checkpoint).awaitTermination()
    assert [r.arrivals for r in streams.port_daily_counts(spark, root).collect()] == [1]


def test_many_small_files_make_one_batch(spark):
    landing, root, checkpoint = (fresh_dir(spark, n) for n in ("landing", "counts", "checkpoint"))
    arrivals(spark, [(float(n), "A", 1.0, "NY", "m.sas7bdat") for n in range(40)]).repartition(20).write.parquet(landing)
    query = streams.start_counts(streams.arrival_stream(spark, landing, bytes_per_trigger=1 << 30), root, checkpoint)
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1
    assert [r.arrivals for r in streams.port_daily_counts(spark, root).collect()] == [40]


def test_all_that_has_landed_makes_one_batch(spark):
    landing, out, checkpoint = (fresh_dir(spark, n) for n in ("landing", "distinct", "checkpoint"))
    for files in (20, 7):
        rows = [(float(n), "A", 1.0, "NY", f"m{files}.sas7bdat") for n in range(40)]
        arrivals(spark, rows + rows[:9]).repartition(files).write.mode("append").parquet(landing)
        query = streams.start_dedup(streams.arrival_stream(spark, landing, files_per_trigger=None), out, checkpoint)
        query.awaitTermination()
        assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [49]
    assert spark.read.parquet(out).count() == 80


def test_valid_rows_of_all_batches_have_ids_of_their_own(spark, sf_tiny):
    i = Inputs(spark, sf_tiny)
    landing, fact, bad, checkpoint = (fresh_dir(spark, n) for n in ("landing", "fact", "quarantine", "checkpoint"))
    for half in ("i94mon <= 6", "i94mon > 6"):
        i.arrivals.where(half).write.mode("append").parquet(landing)
        streams.start_quarantine(streams.arrival_stream(spark, landing), i.dim("city"), fact, bad, checkpoint).awaitTermination()
    stored = spark.read.parquet(fact)
    assert stored.drop("batch_id").schema.names == schemas.FACT_IMMIGRATION.names
    valid = i.arrivals.select("cicid", "source_file").distinct().count() - streams.read_quarantine(spark, bad).count()
    assert stored.count() == stored.select("immigration_id").distinct().count() == valid > 0
