"""Declared schemas of the raw inputs and the stored warehouse tables.

Every reader in this package uses these instead of schema inference, so a
missing column or a changed type fails at read time rather than deep in a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()

# Raw arrival records as delivered in the monthly files: numerics are doubles.
ARRIVAL_NUMERIC_COLUMNS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode",
    "depdate", "i94bir", "i94visa", "count", "biryear", "admnum",
    "validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa",
    "delete_recdup",
]

ARRIVALS = T.StructType([
    T.StructField("cicid", D), T.StructField("i94yr", D), T.StructField("i94mon", D),
    T.StructField("i94cit", D), T.StructField("i94res", D), T.StructField("i94port", S),
    T.StructField("arrdate", D), T.StructField("i94mode", D), T.StructField("i94addr", S),
    T.StructField("depdate", D), T.StructField("i94bir", D), T.StructField("i94visa", D),
    T.StructField("count", D), T.StructField("dtadfile", S), T.StructField("visapost", S),
    T.StructField("occup", S), T.StructField("entdepa", S), T.StructField("entdepd", S),
    T.StructField("entdepu", S), T.StructField("matflag", S), T.StructField("biryear", D),
    T.StructField("dtaddto", S), T.StructField("gender", S), T.StructField("insnum", S),
    T.StructField("airline", S), T.StructField("admnum", D), T.StructField("fltno", S),
    T.StructField("visatype", S), T.StructField("validres", D),
    T.StructField("delete_days", D), T.StructField("delete_mexl", D),
    T.StructField("delete_dup", D), T.StructField("delete_visa", D),
    T.StructField("delete_recdup", D), T.StructField("source_file", S),
])

# Columns the fact drops because they hold one value in every delivered file.
SINGLE_VALUED_COLUMNS = [
    "validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa", "delete_recdup",
]

LABEL_LINES = T.StructType([T.StructField("line_no", L), T.StructField("line", S)])

CITY_TEMPERATURES = T.StructType([
    T.StructField("dt", S),
    T.StructField("AverageTemperature", D),
    T.StructField("AverageTemperatureUncertainty", D),
    T.StructField("City", S), T.StructField("Country", S),
    T.StructField("Latitude", S), T.StructField("Longitude", S),
])

CITY_DEMOGRAPHICS = T.StructType([
    T.StructField("city", S), T.StructField("state", S),
    T.StructField("median_age", D),
    T.StructField("male_population", L), T.StructField("female_population", L),
    T.StructField("total_population", L), T.StructField("number_of_veterans", L),
    T.StructField("foreign_born", L), T.StructField("average_household_size", D),
    T.StructField("state_code", S), T.StructField("race", S), T.StructField("race_count", L),
])

AIRPORT_CODES = T.StructType([
    T.StructField("airport_id", L), T.StructField("ident", S), T.StructField("type", S), T.StructField("name", S),
    T.StructField("elevation_ft", L), T.StructField("continent", S), T.StructField("iso_country", S),
    T.StructField("iso_region", S), T.StructField("municipality", S), T.StructField("gps_code", S),
    T.StructField("iata_code", S), T.StructField("local_code", S), T.StructField("coordinates", S),
])

# The headers of the demographics in their source text, in the order of CITY_DEMOGRAPHICS.
DEMOGRAPHIC_HEADERS = ["City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
                       "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count"]

# Demographic columns renamed by the dimension build.
DEMOGRAPHIC_RENAMES = {
    "median_age": "med_age",
    "male_population": "male_pop",
    "female_population": "female_pop",
    "total_population": "total_pop",
    "number_of_veterans": "no_veterans",
}

FACT_IMMIGRATION = T.StructType([
    T.StructField("immigration_id", L), T.StructField("year", I), T.StructField("month", I),
    T.StructField("city_code", I), T.StructField("origin_country_code", I),
    T.StructField("mode_code", I), T.StructField("age", I), T.StructField("visa_code", I),
    T.StructField("birth_year", I), T.StructField("arrival_date", T.DateType()),
    T.StructField("departure_date", T.DateType()), T.StructField("cicid", D),
    T.StructField("count", D), T.StructField("admnum", D), T.StructField("port_code", S),
    T.StructField("state_code", S), T.StructField("dtadfile", S), T.StructField("visapost", S),
    T.StructField("occup", S), T.StructField("entdepa", S), T.StructField("entdepd", S),
    T.StructField("entdepu", S), T.StructField("matflag", S), T.StructField("dtaddto", S),
    T.StructField("gender", S), T.StructField("insnum", S), T.StructField("airline", S),
    T.StructField("fltno", S), T.StructField("visatype", S),
])

DIM_TEMPERATURE = T.StructType([
    T.StructField("dt", T.DateType()), T.StructField("AverageTemperature", D),
    T.StructField("AverageTemperatureUncertainty", D), T.StructField("City", S),
    T.StructField("Country", S), T.StructField("Latitude", S), T.StructField("Longitude", S),
    T.StructField("year", I), T.StructField("month", I),
])

DIM_DEMOGRAPHIC = T.StructType([
    T.StructField("city", S), T.StructField("state", S), T.StructField("med_age", D),
    T.StructField("male_pop", L), T.StructField("female_pop", L), T.StructField("total_pop", L),
    T.StructField("no_veterans", L), T.StructField("foreign_born", L),
    T.StructField("average_household_size", D), T.StructField("state_code", S),
    T.StructField("race", S), T.StructField("race_count", L),
    T.StructField("demographic_id", L),
])


def code_list_schema(label_name: str, code_type: T.DataType) -> T.StructType:
    """Schema of one code-list dimension: a code and its label."""
    return T.StructType([T.StructField("code", code_type, False),
                         T.StructField(label_name, S, False)])


DIM_COUNTRIES = code_list_schema("country", I)
DIM_CITY = code_list_schema("city", S)
DIM_MODE = code_list_schema("mode", I)
DIM_STATE = code_list_schema("state", S)
DIM_VISA = code_list_schema("visa", I)
