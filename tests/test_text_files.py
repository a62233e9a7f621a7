"""Plain and delimited text written and read back, value by value."""

from __future__ import annotations

import itertools
import os
import tempfile
from collections import Counter

import pytest

from portlake import schemas
from portlake.sources import files, raw


@pytest.fixture
def path() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="text-"), "out")


# Made-up values, each of which some delimited format would change.
TEXTS = [None, "", " ", "NA", "null", '"', '""', '"quoted"', "a,b", "a;b", "a\\", "\\", '\\"', "two\nlines", "cr\rhere", "crlf\r\nhere",
         "\n", " both ends ", "\ttab\t", "Åse ß 日本", "#note", "'", "\\N", "0012", "a\x00b", "=1+1"]
NUMBERS = [None, 0.1, -0.0, 1e300, 5e-324, 123456789.123456789, float("nan"), float("inf")]


@pytest.mark.parametrize("sep", [",", ";"])
def test_delimited_text_keeps_every_value(spark, path, sep):
    made = [(a, b, n, k) for k, ((a, b), n) in enumerate(zip(itertools.product(TEXTS, TEXTS), itertools.cycle(NUMBERS)))]
    table = spark.createDataFrame(made + made[:9], "first string, second string, number double, whole long")
    headers = ["First-one", "the second", "No. 3", "first"]
    files.write_csv(table, path, sep, headers)
    found = files.read_csv(spark, path, table.schema, sep, headers)
    assert found.schema == table.schema
    wanted = Counter((a, b, None if n != n else n, k) for a, b, n, k in map(tuple, table.collect()))
    assert Counter(map(tuple, found.collect())) == wanted


def test_delimited_columns_are_found_by_name(spark, path):
    table = spark.createDataFrame([("x", 1, "2016-02-30"), ("", None, "2016-02-29")], "a string, b long, c string")
    files.write_csv(table, path)
    found = files.read_csv(spark, path, schemas.T.StructType().add("day", "date").add("text", "string"), headers=["c", "a"])
    assert sorted(map(str, found.collect())) == ["Row(day=None, text='x')", "Row(day=datetime.date(2016, 2, 29), text='')"]


def test_empty_tables_stay_empty(spark, path):
    table = spark.createDataFrame([], "a string, b long")
    files.write_csv(table, path)
    assert files.read_csv(spark, path, table.schema).count() == 0
    files.write_lines(table.select("a"), path)
    assert files.read_lines(spark, path).count() == 0


def test_lines_are_numbered_across_the_parts_of_a_file(spark, path):
    os.makedirs(path)
    lines = [["", " tab\t", "cr\r", "two crs\r\r", "", "cr\rinside", "é"][i % 7] * (i % 5) for i in range(5000)]
    with open(f"{path}/a.txt", "w", newline="") as one, open(f"{path}/b.txt", "w", newline="") as other:
        one.write("\n".join(lines[:4000]) + "\n")
        other.write("\n".join(lines[4000:] + ["last without an end"]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = files.read_lines(spark, path).collect()
        assert spark.read.text(path).rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert dict(found) == dict(enumerate([line.removesuffix("\r") for line in lines] + ["last without an end"], 1))
    assert len(found) == 5001


def test_label_text_keeps_its_order(spark, path, sf_tiny):
    lines = raw.read_label_lines(spark, sf_tiny)
    files.write_lines(lines.repartition(7).orderBy("line_no").select("line"), path)
    wanted = {r.line_no: r.line.removesuffix("\r") for r in lines.collect()}
    assert dict(files.read_lines(spark, path).collect()) == wanted
