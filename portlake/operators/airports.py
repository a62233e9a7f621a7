"""Home airports, the ports of their towns, and the nearest city with a climate record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.operators.lookups import code_lookup

EARTH_RADIUS_KM = 6371.0
#: The smallest grid cells are 360 / 2**LEVELS degrees wide, the largest is the globe.
LEVELS = 11
_DEGREES = r"([+-]?\d+(?:\.\d+)?)"


def home_airports(airport_codes: DataFrame) -> DataFrame:
    """Home-country airports with longitude and latitude as numbers.

    Both are NULL unless ``coordinates`` is a longitude, a comma and a latitude that
    name a place on the globe.
    """
    pair = [F.regexp_extract("coordinates", rf"\A{_DEGREES}, *{_DEGREES}\z", i).try_cast("double") for i in (1, 2)]
    on_globe = (F.abs(pair[0]) <= 180) & (F.abs(pair[1]) <= 90)
    return (airport_codes.where(F.col("iso_country") == "US")
            .withColumns({"longitude": F.when(on_globe, pair[0]), "latitude": F.when(on_globe, pair[1])}))


def dim_airport(airport_codes: DataFrame, port_cities: DataFrame) -> DataFrame:
    """Home airports with state, position and the codes of all ports in their town.

    ``port_cities`` has code, city and state of each port.  It comes from the label text,
    so its codes are gathered per town and broadcast.
    """
    towns = (port_cities.where("city is not null and state is not null")
             .groupBy(F.upper("city").alias("town"), F.col("state").alias("town_state"))
             .agg(F.sort_array(F.collect_set("code")).alias("port_codes")))
    state = F.when(F.col("iso_region").rlike(r"\AUS-[A-Z]{2}\z"), F.right("iso_region", F.lit(2)))
    airports = home_airports(airport_codes).withColumns({"municipality": F.upper("municipality"), "state_code": state})
    return (airports.join(code_lookup(towns), (F.col("municipality") == F.col("town")) & (F.col("state_code") == F.col("town_state")), "left")
            .select("airport_id", "ident", "type", "name", "elevation_ft", "municipality", "state_code", "iata_code",
                    "longitude", "latitude", F.coalesce("port_codes", F.array().cast("array<string>")).alias("port_codes")))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    chord = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(level: Column, lat: Column, lon: Column) -> tuple[Column, Column]:
    """Column and row of the grid cell that holds a place; columns close around the globe."""
    per_degree = F.pow(F.lit(2.0), level) / 360
    return (F.pmod(F.floor((lon + 180) * per_degree), F.pow(F.lit(2.0), level).cast("long")).alias("x"),
            F.floor((lat + 90) * per_degree).alias("y"))


def climate_cities(dim_temperature: DataFrame) -> DataFrame:
    """The cities that have a temperature reading and a readable position."""
    def degrees(name: str, positive: str, negative: str) -> Column:
        shape = rf"\A(\d+(?:\.\d+)?)([{positive}{negative}])\z"
        size = F.regexp_extract(name, shape, 1).try_cast("double")
        return F.when(F.regexp_extract(name, shape, 2) == negative, -size).otherwise(size)

    return (dim_temperature.where("AverageTemperature is not null")
            .select(F.col("City").alias("city"), F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude")).distinct()
            .withColumns({"city_lat": degrees("latitude", "N", "S"), "city_lon": degrees("longitude", "E", "W")})
            .where("city_lat is not null and city_lon is not null"))


def nearest_climate_city(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """The nearest of ``cities`` for every airport with a position, however far.

    Cities are entered in grids of twelve cell sizes, in their own cell and the eight
    around it.  Any city found in an airport's cell bounds the distance to the nearest
    one.  The smallest cells that reach so far on all sides then hold the nearest city
    for certain, so an airport is compared with the cities of its region only.
    """
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    around = (cities.select("*", levels).select("*", *_cell(F.col("level"), F.col("city_lat"), F.col("city_lon")))
              .withColumn("dx", F.explode(step)).withColumn("dy", F.explode(step))
              .withColumn("x", F.pmod(F.col("x") + F.col("dx"), F.pow(F.lit(2.0), "level").cast("long")))
              .withColumn("y", F.col("y") + F.col("dy")).drop("dx", "dy"))
    placed = (airports.where("longitude is not null and latitude is not null")
              .select("airport_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    distance = distance_km(F.col("lat"), F.col("lon"), F.col("city_lat"), F.col("city_lon"))

    any_city = around.groupBy("level", "x", "y").agg(F.min(F.struct("city_lat", "city_lon")).alias("c")).select("level", "x", "y", "c.*")
    bounded = (placed.select("*", levels).select("*", *_cell(F.col("level"), F.col("lat"), F.col("lon")))
               .join(any_city, ["level", "x", "y"]).groupBy("airport_id", "lat", "lon").agg(F.min(distance).alias("bound")))
    # Degrees of latitude and of longitude that a circle of this radius covers; all if it holds a pole.
    north = F.degrees(F.col("bound") / EARTH_RADIUS_KM) * 1.000001 + 1e-6
    east = F.degrees(F.asin(F.sin(F.radians(north)) / F.cos(F.radians("lat")))) * 1.000001
    level = F.when(F.abs("lat") + north >= 89.999, 0).otherwise(
        F.least(F.lit(LEVELS), F.floor(F.log2(360 / F.greatest(north, east))))).cast("int")
    nearest = F.min(F.struct(distance.alias("distance_km"), "city", "latitude", "longitude")).alias("nearest")
    return (bounded.withColumn("level", level).select("*", *_cell(F.col("level"), F.col("lat"), F.col("lon")))
            .join(around, ["level", "x", "y"]).groupBy("airport_id").agg(nearest)
            .select("airport_id", "nearest.city", "nearest.latitude", "nearest.longitude", "nearest.distance_km"))
