"""Nearest cities, visitors present, change logs and correlations on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from portlake import schemas
from portlake.operators import airports, analytics, revisions, timeseries

ARRIVAL = dict.fromkeys(schemas.ARRIVALS.fieldNames())


def arrivals(spark, *rows: dict):
    return spark.createDataFrame([tuple((ARRIVAL | r).values()) for r in rows], schemas.ARRIVALS)


def plain_distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    (y, x), (v, u) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def city(name: str, lat: float, lon: float) -> tuple:
    return name, f"{abs(lat):.4f}{'NS'[lat < 0]}", f"{abs(lon):.4f}{'EW'[lon < 0]}", 1.0


def test_nearest_city_anywhere_on_the_globe(spark):
    """Crowded and empty regions, both poles and both sides of the 180th meridian."""
    pick = random.Random(4)
    places = [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(150)]
    places += [(pick.uniform(40, 41), pick.uniform(-75, -74)) for _ in range(150)]
    places += [(pick.uniform(88, 90), pick.uniform(-180, 180)) for _ in range(5)]
    edges = [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (51.9, 179.9), (51.9, -179.9), (0.0, 0.0)]
    for cities in (places, places[150:], [(10.0, 179.0)], [(89.9, 0.0), (89.0, 180.0)]):
        cities = [(round(y, 4), round(x, 4)) for y, x in cities]
        table = spark.createDataFrame([city(f"C{i}", *c) for i, c in enumerate(cities)],
                                      "City string, Latitude string, Longitude string, AverageTemperature double")
        made = edges + [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(300)]
        fields = spark.createDataFrame([(i, y, x) for i, (y, x) in enumerate(made)], "airport_id long, latitude double, longitude double")
        found = {r.airport_id: r for r in airports.nearest_climate_city(fields, airports.climate_cities(table)).collect()}
        assert len(found) == len(made)
        for i, place in enumerate(made):
            assert math.isclose(found[i].distance_km, min(plain_distance(place, c) for c in cities), abs_tol=1e-4)


def test_unreadable_positions_and_equal_distances(spark):
    texts = ["-74.5, 40.9", "-74.5,40.9", "+1,-2", None, "", "-74.5", "-74.5; 40.9", "181, 0", "0, 91", "1,2,3", "a, b", "-74.5, 40.9\n", "180,  -90"]
    codes = spark.createDataFrame([(i, "US", t) for i, t in enumerate(texts)], "airport_id long, iso_country string, coordinates string")
    found = {r.airport_id: (r.longitude, r.latitude) for r in airports.home_airports(codes).collect()}
    readable = {0: (-74.5, 40.9), 1: (-74.5, 40.9), 2: (1.0, -2.0), 12: (180.0, -90.0)}
    assert found == {i: readable.get(i, (None, None)) for i in range(len(texts))}
    cities = spark.createDataFrame([("B", "1N", "1E", 1.0), ("A", "1.0N", "1E", 1.0), ("A", "1N", "1E", 2.0), ("0", "1 N", "1E", 1.0),
                                    ("0", None, "1E", 1.0), ("0", "1N", "1E", None)],
                                   "City string, Latitude string, Longitude string, AverageTemperature double")
    row = airports.nearest_climate_city(airports.home_airports(codes).where("airport_id = 2"), airports.climate_cities(cities)).collect()
    assert [tuple(r)[:4] for r in row] == [(2, "A", "1.0N", "1E")]
    none = airports.climate_cities(cities).limit(0)
    assert airports.nearest_climate_city(airports.home_airports(codes), none).count() == 0


def test_visitors_present(spark):
    stays = [("NY", 10.0, 12.5), ("NY", 10.9, 10.0), ("NY", 11.0, None), ("NY", 11.0, float("nan")), ("NY", 12.0, 11.0), (None, 10.0, 11.0)]
    table = arrivals(spark, *[{"i94addr": s, "arrdate": a, "depdate": d} for s, a, d in stays])
    day = dt.date(1960, 1, 11)
    found = sorted(map(tuple, timeseries.visitors_present_daily(table).collect()), key=str)
    assert found == sorted([("NY", day, 2, 1, 1, 0), ("NY", day + dt.timedelta(1), 2, 0, 1, 2), ("NY", day + dt.timedelta(2), 0, 1, 0, 2),
                            (None, day, 1, 0, 1, 0), (None, day + dt.timedelta(1), 0, 1, 0, 0)], key=str)


def test_changes_between_versions(spark):
    first = {"cicid": 1.0, "source_file": "a.sas7bdat", "gender": "M", "depdate": float("nan"), "airline": "XX"}
    second = first | {"source_file": "a_r2.sas7bdat", "gender": "m", "depdate": 5.0}
    third = second | {"source_file": "a_r10.sas7bdat", "gender": None, "depdate": None, "i94bir": float("nan")}
    alone = first | {"cicid": 2.0}
    again = alone | {"source_file": "b.sas7bdat", "depdate": None}
    found = revisions.revision_change_log(arrivals(spark, third, first, second, second, first, alone, again)).collect()
    assert {tuple(r) for r in found} == {
        (1.0, "a_r2.sas7bdat", "gender", "M", "m", None, None), (1.0, "a_r2.sas7bdat", "depdate", None, None, None, 5.0),
        (1.0, "a_r10.sas7bdat", "gender", "m", None, None, None), (1.0, "a_r10.sas7bdat", "depdate", None, None, 5.0, None)}
    assert len(found) == 4


def test_subtotals_differ_from_missing_values(spark):
    table = arrivals(spark, {"i94mon": 1.0, "i94addr": None, "arrdate": 1.0, "depdate": 4.0},
                     {"i94mon": 1.0, "i94addr": "NY", "arrdate": 1.0, "depdate": 0.0}, {"i94mon": float("nan"), "arrdate": 2.0, "depdate": 3.0})
    found = {(r.level, r.month, r.state_code): (r.arrivals, r.mean_stay) for r in analytics.arrivals_cube(table).collect()}
    assert found["all", None, None] == (3, 2.0) and found["month", None, None] == (1, 1.0)
    assert found["month", 1, None] == (2, 3.0) and found["state_code", None, None] == (2, 2.0)
    assert found["month+state_code", 1, "NY"] == (1, None) and found["month+state_code", 1, None] == (1, 3.0)


def test_correlations_with_ties_and_without_pairs(spark):
    pairs = [("up", x, y) for x, y in [(1.0, 1.0), (2.0, 4.0), (3.0, 9.0), (3.0, 9.0), (None, 2.0), (5.0, None)]]
    pairs += [("flat", float(i), 7.0) for i in range(4)] + [("tied", x, y) for x, y in zip([1.0, 1.0, 2.0, 3.0], [1.0, 2.0, 2.0, 1.0])] + [("one", 1.0, 1.0)]
    found = {r.measure: (r.pairs, r.pearson, r.spearman) for r in analytics.correlations(
        spark.createDataFrame(pairs, "measure string, x double, y double"), ["up", "flat", "tied", "one", "none"]).collect()}
    assert found["up"][0] == 4 and 0.97 < found["up"][1] < 1 and math.isclose(found["up"][2], 1)
    # ranks 1.5, 1.5, 3, 4 and 1.5, 3.5, 3.5, 1.5
    assert found["tied"][0] == 4 and math.isclose(found["tied"][2], -1 / math.sqrt(4.5 * 4), abs_tol=1e-9)
    assert found["flat"] == (4, None, None) and found["one"] == (1, None, None) and found["none"] == (0, None, None)
