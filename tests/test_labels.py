"""Code lists from label text with the awkward cases the format file has."""

from __future__ import annotations

from portlake.operators import labels, tables

# Made-up label text for the test, shaped like the format file: tabs and
# spaces mixed, padding inside quotes, attached and separate terminators, a
# doubled quote, a code given twice, and the visa list inside a comment.
TEXT = [
    "libname library 'x' ;",
    "/* I94CIT & I94RES - codes */",
    "  value i94cntyl",
    "   101 =  'ALPHA'",
    "   102 =  'O''BRIEN LAND'",
    "   101 =  'ALPHA LATER'",
    "   103 =  'No Country Code (103)' ;",
    "",
    "  value $i94prtl",
    "\t'AAA'\t=\t'CITY ONE, AB          '",
    "\t'060'\t=\t'ZERO PORT, CD'",
    "\t'BBB'\t=\t'A=B; C, EF'",
    ";",
    "value i94model",
    "\t1 = 'Air'",
    "\t9 = 'Not reported' ;",
    "/* I94VISA - Visa codes collapsed into three categories:",
    "   1 = Business",
    "   2 = Pleasure",
    "   3 = Student",
    "*/",
    "value i94addrl",
    "\t'AL'='ALABAMA'",
    "\t'99'='All Other Codes' ;",
    "run ;",
]


def _lines(spark):
    return spark.createDataFrame([(i + 1, t + "\r") for i, t in enumerate(TEXT)],
                                 "line_no long, line string")


def test_code_lists(spark):
    got = {(r.block, r.code): r.label
           for r in labels.label_code_lists(_lines(spark)).collect()}
    assert got == {
        ("i94cntyl", "101"): "ALPHA LATER",
        ("i94cntyl", "102"): "O'BRIEN LAND",
        ("i94cntyl", "103"): "No Country Code (103)",
        ("i94prtl", "AAA"): "CITY ONE, AB",
        ("i94prtl", "060"): "ZERO PORT, CD",
        ("i94prtl", "BBB"): "A=B; C, EF",
        ("i94model", "1"): "Air",
        ("i94model", "9"): "Not reported",
        ("i94visa", "1"): "Business",
        ("i94visa", "2"): "Pleasure",
        ("i94visa", "3"): "Student",
        ("i94addrl", "AL"): "ALABAMA",
        ("i94addrl", "99"): "All Other Codes",
    }


def test_dimension_types(spark):
    lines = _lines(spark)
    countries = tables.dim_code_list(lines, "countries")
    assert countries.schema.simpleString() == "struct<code:int,country:string>"
    assert {r.code: r.country for r in countries.collect()}[101] == "ALPHA LATER"
    city = tables.dim_code_list(lines, "city")
    assert "060" in {r.code for r in city.collect()}
