"""The reports restated in plain SQL (DuckDB dialect) over the raw inputs.

Each constant computes what the report of the same name in
:mod:`portlake.plans.reports` returns, written independently from the
definitions rather than from the Spark code, over views named ``arrivals``,
``label_lines``, ``city_temperatures`` and ``city_demographics``.  They serve
as the test of those reports: same rows, same column names and types.
Reports whose values are open (generated ids, estimates, samples, models) have
no SQL here; their tests check properties instead.
"""

from __future__ import annotations

from portlake import schemas

_NUMERIC = schemas.ARRIVAL_NUMERIC_COLUMNS
_ALL = [f.name for f in schemas.ARRIVALS.fields]


def _q(c: str) -> str:
    return f'"{c}"'


def _isnan(c: str) -> str:
    """NaN test that also holds for NaN bit patterns ``isnan`` misses: neither
    finite nor infinite."""
    return f"(NOT isfinite({_q(c)}) AND NOT isinf({_q(c)}))"


def _nn(c: str) -> str:
    """A double column with NaN as NULL."""
    return f"(CASE WHEN {_isnan(c)} THEN NULL ELSE {_q(c)} END)"


def _int(c: str) -> str:
    """A double truncated toward zero to int; NULL, NaN or out of range give NULL."""
    return f"TRY_CAST(trunc({_q(c)}) AS INTEGER)"


def _sas(c: str) -> str:
    """1960-01-01 plus the truncated day count."""
    return f"(DATE '1960-01-01' + {_int(c)})"


_CLEAN_COLS = ", ".join(f"{_nn(c)} AS {_q(c)}" if c in _NUMERIC else _q(c) for c in _ALL)
_REVISION = ("(CASE WHEN regexp_matches(source_file, '_r[0-9]+\\.sas7bdat$') THEN "
             "CAST(regexp_extract(source_file, '_r([0-9]+)\\.sas7bdat$', 1) AS INTEGER) "
             "ELSE 0 END)")

# Current records: one row per cicid, highest revision, then greatest file name.
_CURRENT = f"""cur AS (
  SELECT {_CLEAN_COLS}, {_REVISION} AS revision FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY {_REVISION} DESC, source_file DESC) = 1
)"""


def _clean(s: str) -> str:
    """Strip blanks, a trailing ';', blanks, one pair of quotes, padding; '' -> '."""
    s = f"regexp_replace({s}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    s = f"regexp_replace({s}, ';$', '')"
    s = f"regexp_replace({s}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    s = (f"(CASE WHEN length({s}) >= 2 AND starts_with({s}, '''') AND ends_with({s}, '''') "
         f"THEN substr({s}, 2, length({s}) - 2) ELSE {s} END)")
    s = f"regexp_replace({s}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    return f"replace({s}, '''''', '''')"


# Code lists of the label text: (block, code, label), the later line winning.
_CODES = f"""t AS (
  SELECT line_no, regexp_replace(line, '\\r$', '') AS text FROM label_lines
), starts AS (
  SELECT lower(regexp_extract(text, '(?i)^\\s*value\\s+\\$?(\\w+)\\s*$', 1)) AS block,
         line_no AS s
  FROM t WHERE regexp_matches(text, '(?i)^\\s*value\\s+\\$?\\w+\\s*$')
), ends AS (
  SELECT line_no AS e FROM t
  WHERE contains(regexp_replace(text, '''([^'']|'''')*''', '', 'g'), ';')
    AND NOT starts_with(ltrim(text), '/*') AND NOT starts_with(ltrim(text), '*')
), vstart AS (
  SELECT line_no AS s FROM t WHERE regexp_matches(text, '(?i)/\\*\\s*I94VISA')
), vend AS (
  SELECT line_no AS e FROM t WHERE contains(text, '*/')
), ranges AS (
  SELECT block, s + 1 AS lo, (SELECT min(e) FROM ends WHERE e > s) AS hi FROM starts
  UNION ALL
  SELECT 'i94visa', s + 1, (SELECT min(e) FROM vend WHERE e > s) FROM vstart
), body AS (
  SELECT r.block, t.line_no,
         CASE WHEN r.block = 'i94visa' THEN split_part(t.text, '*/', 1) ELSE t.text END AS b
  FROM t JOIN ranges r ON t.line_no BETWEEN r.lo AND r.hi
), entries AS (
  SELECT block, line_no,
         {_clean("split_part(b, '=', 1)")} AS code,
         {_clean("substr(b, instr(b, '=') + 1)")} AS label
  FROM body
  WHERE contains(b, '=') AND NOT starts_with(ltrim(b), '/*') AND NOT starts_with(ltrim(b), '*')
), codes AS (
  SELECT block, code, arg_max(label, line_no) AS label FROM entries
  WHERE code <> '' GROUP BY block, code
)"""


def _dim(block: str, name: str, numeric: bool) -> str:
    code = "CAST(code AS INTEGER)" if numeric else "code"
    return (f"SELECT {code} AS code, label AS {name} FROM codes WHERE block = '{block}'")


_DIMS = f"""{_CODES},
countries AS ({_dim('i94cntyl', 'country', True)}),
city AS ({_dim('i94prtl', 'city', False)}),
mode AS ({_dim('i94model', 'mode', True)}),
state AS ({_dim('i94addrl', 'state', False)}),
visa AS ({_dim('i94visa', 'visa', True)})"""

_FACT = f"""fact AS (
  SELECT {_int('i94yr')} AS year, {_int('i94mon')} AS month, {_int('i94cit')} AS city_code,
         {_int('i94res')} AS origin_country_code, {_int('i94mode')} AS mode_code,
         {_int('i94bir')} AS age, {_int('i94visa')} AS visa_code,
         {_int('biryear')} AS birth_year, {_sas('arrdate')} AS arrival_date,
         {_sas('depdate')} AS departure_date, cicid, "count", admnum,
         i94port AS port_code, i94addr AS state_code, dtadfile, visapost, occup, entdepa,
         entdepd, entdepu, matflag, dtaddto, gender, insnum, airline, fltno, visatype
  FROM (SELECT DISTINCT * FROM arrivals)
)"""

_DEMOGRAPHIC = """demo AS (
  SELECT DISTINCT upper(city) AS city, upper(state) AS state, median_age AS med_age,
         male_population AS male_pop, female_population AS female_pop,
         total_population AS total_pop, number_of_veterans AS no_veterans, foreign_born,
         average_household_size, state_code, race, race_count
  FROM city_demographics
)"""

_TEMPERATURE = """temp AS (
  SELECT CAST(dt AS DATE) AS dt, AverageTemperature, AverageTemperatureUncertainty,
         upper(City) AS City, upper(Country) AS Country, Latitude, Longitude,
         CAST(year(CAST(dt AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(dt AS DATE)) AS INTEGER) AS month
  FROM city_temperatures
  WHERE Country = 'United States' AND regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_cast(dt AS DATE) IS NOT NULL
    AND strftime(try_cast(dt AS DATE), '%Y-%m-%d') = dt
), readings AS (
  SELECT DISTINCT * FROM temp WHERE AverageTemperature IS NOT NULL
)"""

# --- reading and building tables -------------------------------------------------

SCAN_ARRIVALS = f"SELECT {_CLEAN_COLS} FROM arrivals"

MERGE_ARRIVAL_REVISIONS = f"WITH {_CURRENT} SELECT * FROM cur"

LABEL_CODE_LISTS = f"WITH {_CODES} SELECT block, code, label FROM codes"

DIM_COUNTRIES = f"WITH {_DIMS} SELECT * FROM countries"
DIM_CITY = f"WITH {_DIMS} SELECT * FROM city"
DIM_MODE = f"WITH {_DIMS} SELECT * FROM mode"
DIM_STATE = f"WITH {_DIMS} SELECT * FROM state"
DIM_VISA = f"WITH {_DIMS} SELECT * FROM visa"

DIM_TEMPERATURE = f"""WITH {_TEMPERATURE}
SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude,
       Longitude, year, month FROM temp"""

# --- the state comparison ---------------------------------------------------------

STATE_COMPARISON = f"""WITH {_DIMS}, {_FACT}, {_DEMOGRAPHIC},
fb AS (SELECT state_code, sum(foreign_born) AS fb FROM demo GROUP BY state_code),
per AS (SELECT s.code, s.state, count(*) AS n FROM fact f LEFT JOIN state s ON f.state_code = s.code
        GROUP BY s.code, s.state)
SELECT per.state AS state_name, CAST(sum(n) AS BIGINT) AS total_immigrants,
       CAST(CASE WHEN per.state IS NOT NULL THEN sum(fb.fb) END AS BIGINT) AS foreign_born
FROM per LEFT JOIN fb ON fb.state_code = per.code
GROUP BY per.state"""

TOP_STATES_FOREIGN_BORN = f"""WITH {_DEMOGRAPHIC}
SELECT state, CAST(sum(foreign_born) AS BIGINT) AS total_foreign_born FROM demo
GROUP BY state ORDER BY total_foreign_born DESC NULLS LAST, state ASC LIMIT 3"""

TOP_STATES_ARRIVALS = f"""WITH {_DIMS}, {_FACT}
SELECT s.state, CAST(count(*) AS BIGINT) AS total_count
FROM fact f LEFT JOIN state s ON f.state_code = s.code
GROUP BY s.state ORDER BY total_count DESC, s.state ASC NULLS LAST LIMIT 3"""

TOP_K_OVERLAP = f"""WITH {_DIMS}, {_FACT}, {_DEMOGRAPHIC},
a AS (SELECT f.state_code FROM fact f JOIN state s ON f.state_code = s.code
      GROUP BY f.state_code ORDER BY count(*) DESC, f.state_code LIMIT 3),
b AS (SELECT state_code FROM demo GROUP BY state_code HAVING count(foreign_born) > 0
      ORDER BY sum(foreign_born) DESC, state_code LIMIT 3),
s AS (SELECT state_code FROM a INTERSECT SELECT state_code FROM b)
SELECT coalesce(list_sort(list(state_code)), []) AS shared_codes,
       CAST(count(state_code) AS INTEGER) AS shared, count(state_code) >= 2 AS holds FROM s"""

DECODE_ARRIVALS = f"""WITH {_DIMS}, {_FACT}
SELECT f.cicid, f.arrival_date, f.city_code, c1.country AS citizenship_country,
       f.origin_country_code, c2.country AS residence_country, f.port_code,
       p.city AS port_name, f.mode_code, m.mode AS mode_name, f.state_code,
       s.state AS state_name, f.visa_code, v.visa AS visa_name
FROM fact f
LEFT JOIN countries c1 ON f.city_code = c1.code
LEFT JOIN countries c2 ON f.origin_country_code = c2.code
LEFT JOIN city p ON f.port_code = p.code
LEFT JOIN mode m ON f.mode_code = m.code
LEFT JOIN state s ON f.state_code = s.code
LEFT JOIN visa v ON f.visa_code = v.code"""

# --- arrival reports ---------------------------------------------------------------

ARRIVALS_BY_PORT_MONTH = f"""WITH {_DIMS}, {_CURRENT},
g AS (SELECT i94port AS port_code, {_int('i94mon')} AS month, count(*) AS arrivals
      FROM cur GROUP BY ALL)
SELECT g.port_code, g.month, c.city AS port_name, CAST(g.arrivals AS BIGINT) AS arrivals,
       g.arrivals / sum(g.arrivals) OVER (PARTITION BY g.month) AS share
FROM g LEFT JOIN city c ON g.port_code = c.code"""

ARRIVALS_BY_ORIGIN_COUNTRY = f"""WITH {_DIMS}, {_CURRENT},
g AS (SELECT {_int('i94res')} AS country_code, count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT g.country_code, c.country, CAST(g.arrivals AS BIGINT) AS arrivals,
       CAST(row_number() OVER (ORDER BY g.country_code IS NULL, g.arrivals DESC,
                                        g.country_code) AS INTEGER) AS rank
FROM g LEFT JOIN countries c ON g.country_code = c.code"""

ARRIVALS_BY_VISA_MONTH = f"""WITH {_DIMS}, {_CURRENT},
g AS (SELECT {_int('i94mon')} AS month, {_int('i94visa')} AS visa_code, visatype,
             count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT g.month, g.visa_code, g.visatype, v.visa, CAST(g.arrivals AS BIGINT) AS arrivals
FROM g LEFT JOIN visa v ON g.visa_code = v.code"""

ARRIVALS_BY_MODE = f"""WITH {_DIMS}, {_CURRENT},
g AS (SELECT {_int('i94mode')} AS mode_code, count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT g.mode_code, m.mode, CAST(g.arrivals AS BIGINT) AS arrivals,
       g.arrivals / sum(g.arrivals) OVER () AS share
FROM g LEFT JOIN mode m ON g.mode_code = m.code"""

_STAY = f"({_int('depdate')} - {_int('arrdate')})"

STAY_LENGTH_BY_VISA = f"""WITH {_CURRENT},
s AS (SELECT {_int('i94visa')} AS visa_code, depdate, arrdate,
             CASE WHEN depdate IS NOT NULL AND arrdate IS NOT NULL AND {_STAY} >= 0
                  THEN {_STAY} END AS stay,
             depdate IS NOT NULL AND arrdate IS NOT NULL AND {_STAY} < 0 AS neg
      FROM cur)
SELECT visa_code, CAST(count(stay) AS BIGINT) AS stays, avg(stay) AS mean_stay,
       quantile_cont(stay, 0.5) AS median_stay, quantile_cont(stay, 0.9) AS p90_stay,
       max(stay) AS max_stay, CAST(count(*) FILTER (WHERE depdate IS NULL) AS BIGINT)
         AS no_departure, CAST(count(*) FILTER (WHERE neg) AS BIGINT) AS negative_stays
FROM s GROUP BY visa_code"""

_AGE = _int("i94bir")
_BAND = (f"(CASE WHEN {_AGE} IS NULL OR {_AGE} < 0 THEN 'unknown' WHEN {_AGE} >= 90 THEN '90+' "
         f"ELSE CAST(({_AGE} // 10) * 10 AS VARCHAR) || '-' || "
         f"CAST(({_AGE} // 10) * 10 + 9 AS VARCHAR) END)")

AGE_BAND_BY_COUNTRY = f"""WITH {_CURRENT},
g AS (SELECT {_int('i94res')} AS country_code, {_BAND} AS band, count(*) AS arrivals
      FROM cur GROUP BY ALL)
SELECT country_code, band, CAST(arrivals AS BIGINT) AS arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY country_code) AS share FROM g"""

GENDER_MIX_BY_COUNTRY = f"""WITH {_CURRENT},
g AS (SELECT {_int('i94cit')} AS country_code, gender, count(*) AS arrivals
      FROM cur GROUP BY ALL)
SELECT country_code, gender, CAST(arrivals AS BIGINT) AS arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY country_code) AS share FROM g"""

AIRLINE_SHARE_BY_PORT = f"""WITH {_CURRENT},
g AS (SELECT i94port AS port_code, airline, count(*) AS arrivals FROM cur
      WHERE airline IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY arrivals DESC, airline)
             AS rank, arrivals / sum(arrivals) OVER (PARTITION BY port_code) AS share FROM g)
SELECT port_code, airline, CAST(rank AS INTEGER) AS rank, CAST(arrivals AS BIGINT) AS arrivals,
       share FROM r WHERE rank <= 3"""

WEEKDAY_PROFILE_BY_PORT = f"""WITH {_CURRENT},
g AS (SELECT i94port AS port_code, CAST(isodow({_sas('arrdate')}) AS INTEGER) AS weekday,
             count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT port_code, weekday, CAST(arrivals AS BIGINT) AS arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY port_code) AS share FROM g"""

# --- profiling and validation ------------------------------------------------------


def _missing(c: str) -> str:
    return f"({_q(c)} IS NULL OR {_isnan(c)})" if c in _NUMERIC else f"({_q(c)} IS NULL)"


NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_rows, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS null_fraction FROM arrivals"
    for c in _ALL)


def _value(c: str) -> str:
    return _nn(c) if c in _NUMERIC else _q(c)


CONSTANT_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name FROM arrivals HAVING count({_value(c)}) = 0 OR "
    f"(count({_value(c)}) = count(*) AND count(DISTINCT {_value(c)}) = 1)"
    for c in _ALL)

_PROFILED = ["validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa",
             "delete_recdup", "entdepa", "entdepd", "entdepu", "insnum"]


def _as_text(c: str) -> str:
    """Text of a value the way Spark casts it: doubles with a decimal point."""
    if c not in _NUMERIC:
        return _q(c)
    v = _nn(c)
    return (f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} = trunc({v}) AND abs({v}) < 1e7 "
            f"THEN CAST(CAST({v} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({v} AS VARCHAR) END)")


DISTINCT_VALUES_PROFILE = "WITH d AS (SELECT DISTINCT * FROM arrivals)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_as_text(c)} AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM d GROUP BY ALL" for c in _PROFILED)

DESCRIBE_NUMERIC = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({_nn(c)}) AS BIGINT) AS n, "
    f"avg({_nn(c)}) AS mean, stddev_samp({_nn(c)}) AS stddev, min({_nn(c)}) AS min, "
    f"quantile_cont({_nn(c)}, 0.25) AS q1, quantile_cont({_nn(c)}, 0.5) AS median, "
    f"quantile_cont({_nn(c)}, 0.75) AS q3, max({_nn(c)}) AS max FROM arrivals"
    for c in _NUMERIC)


def _validity(col: str, block: str, numeric: bool) -> str:
    code = f"CAST({_int(col)} AS VARCHAR)" if numeric else _q(col)
    listed = ("(SELECT DISTINCT CAST(try_cast(code AS INTEGER) AS VARCHAR) AS code FROM codes "
              f"WHERE block = '{block}')" if numeric else
              f"(SELECT code FROM codes WHERE block = '{block}')")
    return f"""SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE x.code IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE l.code IS NOT NULL) AS BIGINT) AS valid_rows,
  CAST(count(*) FILTER (WHERE x.code IS NOT NULL AND l.code IS NULL) AS BIGINT) AS invalid_rows,
  CAST(count(DISTINCT x.code) FILTER (WHERE x.code IS NOT NULL AND l.code IS NULL) AS BIGINT)
    AS invalid_codes
FROM (SELECT {code} AS code FROM d) x LEFT JOIN {listed} l ON x.code = l.code"""


CODE_VALIDITY_REPORT = (f"WITH {_CODES}, d AS (SELECT DISTINCT * FROM arrivals)\n"
                        + "\nUNION ALL\n".join([
                            _validity("i94cit", "i94cntyl", True),
                            _validity("i94res", "i94cntyl", True),
                            _validity("i94mode", "i94model", True),
                            _validity("i94visa", "i94visa", True),
                            _validity("i94port", "i94prtl", False),
                            _validity("i94addr", "i94addrl", False)]))

DUPLICATE_REPORT = """WITH r AS (SELECT source_file, count(*) AS rows FROM arrivals GROUP BY 1),
d AS (SELECT source_file, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM arrivals) GROUP BY 1),
ids AS (SELECT DISTINCT cicid, source_file FROM arrivals),
multi AS (SELECT cicid FROM ids GROUP BY cicid HAVING count(*) > 1),
s AS (SELECT source_file, count(*) AS shared_ids FROM ids WHERE cicid IN (SELECT cicid FROM multi)
      GROUP BY 1)
SELECT r.source_file, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(shared_ids, 0) AS BIGINT) AS shared_ids
FROM r JOIN d USING (source_file) LEFT JOIN s USING (source_file)"""

QUARANTINE_ARRIVALS = f"""WITH {_CODES}, d AS (SELECT DISTINCT * FROM arrivals),
c AS (SELECT cicid, source_file,
        CASE WHEN i94port IS NULL OR i94port NOT IN (SELECT code FROM codes WHERE block = 'i94prtl')
               THEN 'unknown_port'
             WHEN {_nn('depdate')} < {_nn('arrdate')} THEN 'departure_before_arrival'
             WHEN {_nn('i94bir')} < 0 OR {_nn('i94bir')} > 120 THEN 'bad_age' END AS reason
      FROM d)
SELECT cicid, source_file, reason FROM c WHERE reason IS NOT NULL"""

# --- demographics ------------------------------------------------------------------

STATE_NAME_MISMATCHES = f"""WITH {_DIMS},
p AS (SELECT DISTINCT state_code, state FROM city_demographics)
SELECT s.code, s.state AS label_name, p.state AS demographic_name
FROM p JOIN state s ON p.state_code = s.code
WHERE upper(trim(p.state)) <> upper(trim(s.state))"""

_CITIES = f"""{_DEMOGRAPHIC}, cities AS (
  SELECT DISTINCT state_code, city, med_age, male_pop, female_pop, total_pop, no_veterans,
         foreign_born, average_household_size FROM demo
), totals AS (
  SELECT state_code, CAST(count(*) AS BIGINT) AS cities,
         CAST(sum(total_pop) AS BIGINT) AS total_pop, CAST(sum(male_pop) AS BIGINT) AS male_pop,
         CAST(sum(female_pop) AS BIGINT) AS female_pop,
         CAST(sum(no_veterans) AS BIGINT) AS no_veterans,
         CAST(sum(foreign_born) AS BIGINT) AS foreign_born
  FROM cities GROUP BY state_code
)"""

STATE_POPULATION_TOTALS = f"""WITH {_CITIES}
SELECT *, CASE WHEN total_pop <> 0 THEN foreign_born / total_pop END AS foreign_born_share
FROM totals"""

RACE_SHARE_BY_STATE = f"""WITH {_DEMOGRAPHIC},
g AS (SELECT state_code, race, CAST(coalesce(sum(race_count), 0) AS BIGINT) AS residents
      FROM demo GROUP BY ALL)
SELECT state_code, race, residents,
       CASE WHEN sum(residents) OVER (PARTITION BY state_code) <> 0
            THEN residents / sum(residents) OVER (PARTITION BY state_code) END AS share FROM g"""

ARRIVALS_PER_CAPITA = f"""WITH {_DIMS}, {_CURRENT}, {_CITIES},
n AS (SELECT i94addr, count(*) AS n FROM cur GROUP BY 1)
SELECT s.code AS state_code, s.state AS state_name, CAST(coalesce(n.n, 0) AS BIGINT) AS arrivals,
       t.total_pop,
       CASE WHEN t.total_pop <> 0 THEN 1000 * coalesce(n.n, 0) / t.total_pop END AS per_thousand
FROM state s JOIN totals t ON t.state_code = s.code LEFT JOIN n ON n.i94addr = s.code"""

ARRIVALS_BY_DEMOGRAPHY = f"""WITH {_DIMS}, {_FACT}, {_DEMOGRAPHIC},
g AS (SELECT state_code, origin_country_code, count(*) AS arrivals FROM fact GROUP BY ALL),
r AS (SELECT state_code, race, CAST(sum(race_count) AS BIGINT) AS residents FROM demo
      GROUP BY ALL)
SELECT g.state_code, g.origin_country_code, c.country, r.race,
       CAST(g.arrivals AS BIGINT) AS arrivals, r.residents
FROM g LEFT JOIN countries c ON g.origin_country_code = c.code
LEFT JOIN r ON g.state_code = r.state_code"""

# --- time series --------------------------------------------------------------------

STATE_MONTH_RANKING = f"""WITH {_DIMS}, {_CURRENT},
g AS (SELECT {_int('i94mon')} AS month, i94addr AS state_code, count(*) AS arrivals FROM cur
      WHERE i94addr IN (SELECT code FROM state) GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY arrivals DESC) AS INTEGER)
             AS rank FROM g)
SELECT r.month, r.state_code, CAST(r.arrivals AS BIGINT) AS arrivals, r.rank,
       p.rank AS prev_rank, CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM r LEFT JOIN r p ON p.state_code = r.state_code AND p.month = r.month - 1 AND r.month > 1"""

_DAILY = f"""daily AS (
  SELECT i94port AS port_code, {_sas('arrdate')} AS arrival_date, count(*) AS arrivals
  FROM cur GROUP BY ALL
)"""

DAILY_ARRIVALS_BY_PORT = f"""WITH {_CURRENT}, {_DAILY}
SELECT port_code, arrival_date, CAST(arrivals AS BIGINT) AS arrivals FROM daily"""

_SERIES = f"""{_DAILY}, bounds AS (
  SELECT port_code, min(arrival_date) AS lo, max(arrival_date) AS hi FROM daily GROUP BY 1
), cal AS (
  SELECT port_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM bounds
), series AS (
  SELECT c.port_code, c.day, CAST(coalesce(d.arrivals, 0) AS BIGINT) AS arrivals
  FROM cal c LEFT JOIN daily d
    ON c.port_code IS NOT DISTINCT FROM d.port_code AND c.day = d.arrival_date
)"""

ROLLING_7DAY_ARRIVALS_BY_PORT = f"""WITH {_CURRENT}, {_SERIES}
SELECT port_code, day, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY port_code ORDER BY day
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM series"""

DAILY_COUNT_ANOMALIES = f"""WITH {_CURRENT}, {_SERIES},
w AS (SELECT port_code, day, arrivals,
        count(*) OVER b AS n, avg(arrivals) OVER b AS base_mean, stddev_samp(arrivals) OVER b AS sd
      FROM series
      WINDOW b AS (PARTITION BY port_code ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN sd <> 0 THEN (arrivals - base_mean) / sd END AS z FROM w WHERE n = 28)
SELECT port_code, day, arrivals, base_mean, z FROM z WHERE abs(z) > 3"""

MONTH_OVER_MONTH_BY_STATE = f"""WITH {_CURRENT},
g AS (SELECT i94addr AS state_code, {_int('i94mon')} AS month, count(*) AS n FROM cur
      GROUP BY ALL),
s AS (SELECT DISTINCT state_code FROM g),
f AS (SELECT s.state_code, CAST(m.m AS INTEGER) AS month, CAST(coalesce(g.n, 0) AS BIGINT)
             AS arrivals
      FROM s CROSS JOIN range(1, 13) m(m)
      LEFT JOIN g ON g.state_code IS NOT DISTINCT FROM s.state_code AND g.month = m.m),
p AS (SELECT *, lag(arrivals) OVER (PARTITION BY state_code ORDER BY month) AS prev_arrivals
      FROM f)
SELECT state_code, month, arrivals, prev_arrivals,
       CAST(arrivals - prev_arrivals AS BIGINT) AS change,
       CASE WHEN prev_arrivals <> 0 THEN (arrivals - prev_arrivals) / prev_arrivals END
         AS pct_change
FROM p"""

OVERSTAY_CANDIDATES = f"""WITH {_CURRENT},
u AS (SELECT *, CASE WHEN regexp_matches(dtaddto, '^[0-9]{{8}}$')
                     AND strftime(try_strptime(dtaddto, '%m%d%Y'), '%m%d%Y') = dtaddto
                     THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
      FROM cur WHERE depdate IS NULL)
SELECT cicid, i94port AS port_code, {_int('i94res')} AS country_code, visatype, admitted_until,
       CAST(DATE '2017-06-30' - admitted_until AS INTEGER) AS days_over
FROM u WHERE admitted_until < DATE '2017-06-30'"""

LATE_FILED_RECORDS = f"""WITH d AS (SELECT DISTINCT * FROM arrivals),
e AS (SELECT source_file,
        CASE WHEN {_sas('arrdate')} < make_date({_int('i94yr')}, {_int('i94mon')}, 1)
             THEN make_date({_int('i94yr')}, {_int('i94mon')}, 1) - {_sas('arrdate')} END AS early
      FROM d)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(early) AS BIGINT) AS late_rows,
       CAST(max(early) AS INTEGER) AS max_days_early FROM e GROUP BY 1"""

# --- climate -------------------------------------------------------------------------

_PORTS = f"""{_DIMS}, ports AS (
  SELECT code,
         CASE WHEN contains(city, ',') THEN trim(split_part(city, ',', 1)) ELSE trim(city) END
           AS city,
         CASE WHEN contains(city, ',')
                   AND regexp_matches(trim(regexp_extract(city, '[^,]*$')), '^[A-Z]{{2}}$')
              THEN trim(regexp_extract(city, '[^,]*$')) END AS state,
         starts_with(city, 'No PORT Code') AS placeholder
  FROM city
)"""

PORT_CITY_STATE = f"WITH {_PORTS} SELECT code, city, state, placeholder FROM ports"

ARRIVALS_BY_CLIMATE = f"""WITH {_PORTS}, {_FACT}, {_TEMPERATURE},
g AS (SELECT port_code, month, count(*) AS arrivals FROM fact GROUP BY ALL),
clim AS (SELECT City, month, avg(AverageTemperature) AS t FROM readings GROUP BY ALL)
SELECT g.port_code, g.month, p.city, CAST(g.arrivals AS BIGINT) AS arrivals,
       clim.t AS avg_temperature
FROM g LEFT JOIN ports p ON g.port_code = p.code
LEFT JOIN clim ON clim.City = upper(p.city) AND clim.month = g.month"""

_CLIMATOLOGY = f"""{_TEMPERATURE}, clim AS (
  SELECT City, Latitude, Longitude, month, CAST(count(*) AS BIGINT) AS readings,
         avg(AverageTemperature) AS mean_temp, min(AverageTemperature) AS min_temp,
         max(AverageTemperature) AS max_temp, avg(AverageTemperatureUncertainty)
           AS mean_uncertainty, stddev_samp(AverageTemperature) AS sd
  FROM readings WHERE year BETWEEN 1951 AND 1980 GROUP BY ALL
)"""

TEMPERATURE_CLIMATOLOGY = f"""WITH {_CLIMATOLOGY}
SELECT City, Latitude, Longitude, month, readings, mean_temp, min_temp, max_temp,
       mean_uncertainty FROM clim"""

TEMPERATURE_ANOMALIES = f"""WITH {_CLIMATOLOGY}
SELECT r.City, r.Latitude, r.Longitude, r.dt, r.AverageTemperature - c.mean_temp AS anomaly,
       CASE WHEN c.sd <> 0 THEN (r.AverageTemperature - c.mean_temp) / c.sd END AS z
FROM readings r JOIN clim c ON r.City = c.City
  AND r.Latitude IS NOT DISTINCT FROM c.Latitude AND r.Longitude IS NOT DISTINCT FROM c.Longitude
  AND r.month = c.month"""

WARMING_TREND_BY_CITY = f"""WITH {_TEMPERATURE},
y AS (SELECT City, Latitude, Longitude, year, avg(AverageTemperature) AS t FROM readings
      GROUP BY ALL HAVING count(DISTINCT month) = 12)
SELECT City, Latitude, Longitude, CAST(count(*) AS INTEGER) AS years,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       100 * regr_slope(t, year) AS slope_per_century
FROM y GROUP BY ALL HAVING count(*) >= 10"""

TEMPERATURE_GAP_FILL = f"""WITH {_TEMPERATURE},
m AS (SELECT City, Latitude, Longitude, dt, avg(AverageTemperature) AS v
      FROM (SELECT DISTINCT * FROM temp) GROUP BY ALL),
b AS (SELECT City, Latitude, Longitude, min(dt) AS lo, max(dt) AS hi FROM m
      WHERE v IS NOT NULL GROUP BY ALL),
cal AS (SELECT City, Latitude, Longitude,
               CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS dt FROM b),
s AS (SELECT c.City, c.Latitude, c.Longitude, c.dt, m.v,
             year(c.dt) * 12 + month(c.dt) AS i FROM cal c LEFT JOIN m
        ON c.City = m.City AND c.Latitude IS NOT DISTINCT FROM m.Latitude
       AND c.Longitude IS NOT DISTINCT FROM m.Longitude AND c.dt = m.dt),
n AS (SELECT *,
        last_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER bw AS i0,
        last_value(v IGNORE NULLS) OVER bw AS v0,
        first_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER fw AS i1,
        first_value(v IGNORE NULLS) OVER fw AS v1
      FROM s
      WINDOW bw AS (PARTITION BY City, Latitude, Longitude ORDER BY i
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             fw AS (PARTITION BY City, Latitude, Longitude ORDER BY i
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT City, Latitude, Longitude, dt,
       CASE WHEN v IS NOT NULL THEN v
            WHEN i1 - i0 <= 4 THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0) END AS temperature,
       coalesce(v IS NULL AND i1 - i0 <= 4, false) AS filled
FROM n"""

# --- the stored warehouse --------------------------------------------------------------

CHECK_LEFT_JOIN = f"""WITH {_DIMS}, {_FACT},
j AS (SELECT f.state_code, s.code FROM fact f LEFT JOIN state s ON f.state_code = s.code)
SELECT CAST((SELECT count(*) FROM fact) AS BIGINT) AS left_rows,
       CAST(count(*) AS BIGINT) AS joined_rows,
       CAST(count(*) FILTER (WHERE code IS NOT NULL) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE code IS NULL AND state_code IS NOT NULL) AS BIGINT)
         AS orphan_rows,
       CAST(count(*) FILTER (WHERE state_code IS NULL) AS BIGINT) AS null_key_rows,
       count(*) > 0 AS passed
FROM j"""

CHECK_NOT_EMPTY = """SELECT 'immigration' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       count(*) > 0 AS passed FROM (SELECT DISTINCT * FROM arrivals)"""

_TABLE_COUNTS = f"""{_DIMS}, {_FACT}, {_DEMOGRAPHIC}, {_TEMPERATURE},
counts AS (
  SELECT 'immigration' AS table_name, count(*) AS n FROM fact
  UNION ALL SELECT 'countries', count(*) FROM countries
  UNION ALL SELECT 'city', count(*) FROM city
  UNION ALL SELECT 'mode', count(*) FROM mode
  UNION ALL SELECT 'state', count(*) FROM state
  UNION ALL SELECT 'visa', count(*) FROM visa
  UNION ALL SELECT 'temperature', count(*) FROM temp
  UNION ALL SELECT 'demographic', count(*) FROM demo
)"""

BUILD_WAREHOUSE = f"""WITH {_TABLE_COUNTS}
SELECT table_name, CAST(n AS BIGINT) AS row_count, n > 0 AS passed FROM counts"""

CHECK_ALL_TABLES = f"""WITH {_TABLE_COUNTS}
SELECT table_name, CAST(n AS BIGINT) AS row_count, n > 0 AS passed,
       bool_and(n > 0) OVER () AS all_passed FROM counts"""

REFRESH_MONTH = f"""WITH {_FACT}
SELECT year, month, CAST(count(*) AS BIGINT) AS rows, min(arrival_date) AS min_arrival,
       max(arrival_date) AS max_arrival FROM fact GROUP BY ALL"""


# --- airports, presence, revisions, cubes and correlations ------------------------------

_AIRPORTS = r"""airports AS (
  SELECT *, regexp_full_match(coordinates, '[+-]?\d+(\.\d+)?, *[+-]?\d+(\.\d+)?') AS readable,
         TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE) AS x, TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS y
  FROM airport_codes WHERE iso_country = 'US'
), placed AS (
  SELECT * EXCLUDE (x, y, readable), CASE WHEN readable AND abs(x) <= 180 AND abs(y) <= 90 THEN x END AS longitude,
         CASE WHEN readable AND abs(x) <= 180 AND abs(y) <= 90 THEN y END AS latitude
  FROM airports
)"""

DIM_AIRPORT = f"""WITH {_PORTS}, {_AIRPORTS}, named AS (
  SELECT *, upper(replace(municipality, 'ß', 'SS')) AS town,
         CASE WHEN regexp_full_match(iso_region, 'US-[A-Z]{{2}}') THEN right(iso_region, 2) END AS region FROM placed)
SELECT airport_id, ident, type, name, elevation_ft, town AS municipality, region AS state_code, iata_code, longitude, latitude,
       coalesce((SELECT list(DISTINCT code ORDER BY code) FROM ports WHERE upper(ports.city) = town AND ports.state = region),
                CAST([] AS VARCHAR[])) AS port_codes
FROM named"""

NEAREST_CLIMATE_CITY = rf"""WITH {_TEMPERATURE}, {_AIRPORTS}, cities AS (
  SELECT DISTINCT City, Latitude, Longitude,
         CAST(regexp_extract(Latitude, '[0-9.]+') AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
         CAST(regexp_extract(Longitude, '[0-9.]+') AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM readings WHERE regexp_full_match(Latitude, '\d+(\.\d+)?[NS]') AND regexp_full_match(Longitude, '\d+(\.\d+)?[EW]')
), pairs AS (
  SELECT airport_id, c.*, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - lat) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(lat)) * pow(sin(radians(a.longitude - lon) / 2), 2)))) AS distance_km
  FROM placed a, cities c WHERE a.longitude IS NOT NULL)
SELECT airport_id, City AS city, Latitude AS latitude, Longitude AS longitude, distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, City, Latitude, Longitude) = 1"""

VISITORS_PRESENT_DAILY = f"""WITH {_CURRENT}, stays AS (
  SELECT i94addr AS s, {_sas('arrdate')} AS a, {_sas('depdate')} AS d FROM cur WHERE {_sas('depdate')} IS NULL OR {_int('depdate')} >= {_int('arrdate')}
), days AS (SELECT s, a AS day FROM stays UNION SELECT s, d FROM stays WHERE d IS NOT NULL),
known AS (SELECT s, a, d, count(*) AS n FROM stays GROUP BY ALL)
SELECT days.s AS state_code, day, CAST(coalesce(sum(n) FILTER (a = day), 0) AS BIGINT) AS arrivals,
       CAST(coalesce(sum(n) FILTER (d = day), 0) AS BIGINT) AS departures,
       CAST(coalesce(sum(n) FILTER (a <= day AND d > day), 0) AS BIGINT) AS present,
       CAST(coalesce(sum(n) FILTER (a <= day AND d IS NULL), 0) AS BIGINT) AS no_departure
FROM days JOIN known ON days.s IS NOT DISTINCT FROM known.s GROUP BY ALL"""


def _changes(column: str) -> str:
    """Changes of one column between neighbouring versions."""
    text, number = ("NULL", column) if column in _NUMERIC else (column, "NULL")
    old, new = (v if v == "NULL" else f'o."{v}"' for v in (text, number)), (v if v == "NULL" else f'n."{v}"' for v in (text, number))
    (old_text, old_number), (new_text, new_number) = old, new
    return f"""SELECT n.cicid, n.source_file, '{column}' AS column_name, CAST({old_text} AS VARCHAR) AS old_text, CAST({new_text} AS VARCHAR) AS new_text,
       CAST({old_number} AS DOUBLE) AS old_number, CAST({new_number} AS DOUBLE) AS new_number
FROM versions n JOIN versions o ON n.cicid = o.cicid AND n.place = o.place + 1 WHERE n."{column}" IS DISTINCT FROM o."{column}\""""


REVISION_CHANGE_LOG = f"""WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY {_REVISION}, source_file) AS place FROM (SELECT DISTINCT {_CLEAN_COLS} FROM arrivals))
""" + "\nUNION ALL\n".join(_changes(c) for c in _ALL if c not in ("cicid", "source_file"))

ARRIVALS_CUBE = f"""WITH {_CURRENT}, r AS (
  SELECT {_int('i94mon')} AS month, {_int('i94visa')} AS visa_code, {_int('i94res')} AS country_code, i94addr AS state_code,
         {_int('depdate')} - {_int('arrdate')} AS stay FROM cur)
SELECT CASE WHEN grouping(month, visa_code, country_code, state_code) = 15 THEN 'all' ELSE concat_ws('+',
         CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(visa_code) = 0 THEN 'visa_code' END,
         CASE WHEN grouping(country_code) = 0 THEN 'country_code' END, CASE WHEN grouping(state_code) = 0 THEN 'state_code' END) END AS level,
       month, visa_code, country_code, state_code, CAST(count(*) AS BIGINT) AS arrivals, avg(stay) FILTER (stay >= 0) AS mean_stay
FROM r GROUP BY CUBE (month, visa_code, country_code, state_code)"""

ARRIVALS_CORRELATIONS = f"""WITH capita AS ({ARRIVALS_PER_CAPITA}), totals AS ({STATE_POPULATION_TOTALS}), weather AS ({ARRIVALS_BY_CLIMATE}),
pairs AS (
  SELECT 'foreign_born' AS measure, arrivals AS x, CAST(foreign_born AS DOUBLE) AS y FROM capita JOIN totals USING (state_code)
  UNION ALL SELECT 'total_pop', arrivals, totals.total_pop FROM capita JOIN totals USING (state_code)
  UNION ALL SELECT 'no_veterans', arrivals, no_veterans FROM capita JOIN totals USING (state_code)
  UNION ALL SELECT 'foreign_born_share', arrivals, foreign_born_share FROM capita JOIN totals USING (state_code)
  UNION ALL SELECT 'avg_temperature', arrivals, avg_temperature FROM weather
), full_pairs AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
ranked AS (
  SELECT a.measure, a.x, a.y,
         (SELECT count(*) FILTER (b.x < a.x) + (count(*) FILTER (b.x = a.x) + 1) / 2 FROM full_pairs b WHERE b.measure = a.measure) AS rx,
         (SELECT count(*) FILTER (b.y < a.y) + (count(*) FILTER (b.y = a.y) + 1) / 2 FROM full_pairs b WHERE b.measure = a.measure) AS ry
  FROM full_pairs a)
SELECT m.measure, CAST(count(r.x) AS BIGINT) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM (VALUES ('foreign_born'), ('total_pop'), ('no_veterans'), ('foreign_born_share'), ('avg_temperature')) m(measure)
LEFT JOIN ranked r USING (measure) GROUP BY m.measure"""


def all_sql() -> dict[str, str]:
    """Every report with SQL here, keyed by report name."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}
