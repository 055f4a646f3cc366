"""Independent DuckDB reference queries over the raw tables, used by tests to verify the flight jobs."""

_FLIGHTS = """
    f AS (
        SELECT flightdate, year(flightdate)::INT AS year, isodow(flightdate)::INT AS dayofweek,
            coalesce(iata_code_reporting_airline, '') AS carrier,
            coalesce(origin, '') AS origin, coalesce(dest, '') AS dest,
            coalesce(origincityname, '') AS origincityname, coalesce(destcityname, '') AS destcityname,
            coalesce(originstate, '') AS originstate, coalesce(deststate, '') AS deststate,
            coalesce(depdelay > 10, false) AS late, arrdelayminutes
        FROM flights)
"""
_DELAYED = "count(*) FILTER (late)"

AVG_MONTHLY_FLIGHTS = """
    SELECT avg(n) AS avg_flights FROM (SELECT count(*) AS n FROM flights GROUP BY year(flightdate), month(flightdate))
"""

AVG_MONTHLY_DELAYED = """
    SELECT avg(n) AS avg_delayed
    FROM (SELECT count(*) AS n FROM flights WHERE depdel15 = 1 GROUP BY year(flightdate), month(flightdate))
"""

FLIGHTS_BY_WEEKDAY = (
    f"WITH {_FLIGHTS} SELECT dayofweek, count(*) AS flights FROM f GROUP BY ALL"
)

DELAYS_BY_WEEKDAY = f"""
    WITH {_FLIGHTS} SELECT dayofweek, count(*) AS delayed FROM f WHERE late AND year BETWEEN 2000 AND 2008 GROUP BY ALL
"""

TOP_DELAY_AIRPORTS = f"""
    WITH {_FLIGHTS}
    SELECT origin, count(*) AS delayed FROM f WHERE late AND year BETWEEN 2000 AND 2008
    GROUP BY ALL ORDER BY delayed DESC, origin LIMIT 10
"""

TOP_ROUTES = f"""
    WITH {_FLIGHTS}
    SELECT origincityname, destcityname, count(*) AS flights FROM f GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10
"""

TOP_ORIGIN_CITIES = f"""
    WITH {_FLIGHTS} SELECT origincityname, count(*) AS flights FROM f GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

CARRIER_DELAY_COUNTS = f"""
    WITH {_FLIGHTS}
    SELECT period, carrier, {_DELAYED} AS delayed, count(*) AS flights, 100 * {_DELAYED} / count(*) AS delayed_pct
    FROM f JOIN (VALUES ('2007', 2007, 2007), ('2000-2008', 2000, 2008)) p(period, low, high)
        ON year BETWEEN low AND high
    GROUP BY ALL HAVING bool_or(late)
"""

CARRIER_DELAY_PCT = f"""
    WITH {_FLIGHTS}
    SELECT period, carrier, 100 * {_DELAYED} / count(*) AS delayed_pct
    FROM (SELECT 'all' AS period, * FROM f UNION ALL SELECT '2000-2008', * FROM f WHERE year BETWEEN 2000 AND 2008)
    GROUP BY ALL
"""

YEARLY_DELAY_PCT = f"""
    WITH {_FLIGHTS}
    SELECT year, count(*) AS flights, {_DELAYED} AS delayed, 100 * {_DELAYED} / count(*) AS delayed_pct
    FROM f GROUP BY ALL
"""

BEST_CONNECTED_CITIES = f"""
    WITH {_FLIGHTS}
    SELECT period, destcityname, count(DISTINCT origincityname) AS origin_cities
    FROM (SELECT 'all' AS period, * FROM f UNION ALL SELECT '2000-2010', * FROM f WHERE year BETWEEN 2000 AND 2010)
    GROUP BY period, destcityname
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY origin_cities DESC, destcityname) <= 10
"""

CARRIER_SCORECARD = f"""
    WITH {_FLIGHTS},
    totals AS (
        SELECT carrier, min(year) AS first_year, max(year) AS last_year, count(*) AS flights,
            count(*) FILTER (arrdelayminutes > 30) AS flights_delayed
        FROM f
        WHERE dayofweek <= 5 AND year < 2010 AND NOT list_has_any([originstate, deststate], ['AK', 'HI', 'PR', 'VI'])
        GROUP BY ALL),
    divided AS (
        SELECT *, 100 * flights_delayed // flights AS whole, 100 * flights_delayed % flights AS rest FROM totals)
    SELECT * EXCLUDE (whole, rest),
        (whole + (2 * rest > flights OR (2 * rest = flights AND whole % 2 = 1))::INT) / 100 AS rate,
        flights > 100000 AS major
    FROM divided WHERE last_year > 1990 ORDER BY rate DESC, carrier LIMIT 1000
"""

AIRPORT_DELAY_PROFILE = f"""
    WITH {_FLIGHTS},
    directory AS (SELECT DISTINCT ON (code) * FROM airports WHERE code <> '' ORDER BY code, airport_id)
    SELECT origin, name, latitude, longitude, count(*) AS flights, count(DISTINCT dest) AS destinations,
        100 * {_DELAYED} / count(*) AS delayed_pct
    FROM f LEFT JOIN directory ON code = origin GROUP BY ALL
"""

CHECKED_CELLS = """
    numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS n, * EXCLUDE (year, quarter, month, dayofmonth, dayofweek) FROM flights),
    cells AS (
        SELECT * FROM (SELECT n, COLUMNS(* EXCLUDE (n))::VARCHAR FROM numbered)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))),
    checked AS (
        SELECT n, column_name, CASE
            WHEN value IS NULL THEN 'missing'
            WHEN column_name = 'reporting_airline' AND value NOT IN (SELECT code FROM carriers) THEN 'unknown_code'
            WHEN column_name IN ('origin', 'dest') AND strlen(value) > 5 THEN 'too_long'
            WHEN regexp_full_match(column_name, '(origin|dest)state(fips)?') AND strlen(value) > 2 THEN 'too_long'
            WHEN column_name = 'cancellationcode' AND strlen(value) > 1 THEN 'too_long'
            WHEN column_type = 'BIGINT' AND value LIKE '-%' AND NOT regexp_full_match(
                column_name, '(dep|arr|nas|divarr)delay|.*delaygroups|.*elapsedtime') THEN 'negative'
            END AS rule
        FROM cells JOIN (DESCRIBE flights) USING (column_name))
"""

SCHEMA_VIOLATIONS = f"""
    WITH {CHECKED_CELLS} SELECT column_name, rule, count(*) AS row_count FROM checked WHERE rule NOTNULL GROUP BY ALL
"""

ACCEPTED_FLIGHTS = f"""
    WITH {CHECKED_CELLS}
    SELECT flightdate, year(flightdate)::INT AS year, quarter(flightdate)::INT AS quarter,
        month(flightdate)::INT AS month, day(flightdate)::INT AS dayofmonth, isodow(flightdate)::INT AS dayofweek,
        reporting_airline, enum_value,
        coalesce(COLUMNS(['tail_number', 'flight_number_reporting_airline', 'origin', 'dest']), ''),
        coalesce(COLUMNS(['depdelay', 'arrdelay', 'airtime']), 0),
        coalesce(COLUMNS(['cancellationcode', 'div2airport']), ''), coalesce(div2airportid, 0) AS div2airportid,
        numbered.div2airport AS div2airportnull, numbered.div2airportid AS div2airportidnull
    FROM numbered JOIN carriers ON code = reporting_airline
    WHERE n NOT IN (SELECT n FROM checked WHERE rule <> 'missing')
"""

FLIGHTS_OF_JANUARY_2000 = """
    SELECT 2000 AS year, 1 AS month, count(*) AS flights FROM flights WHERE strftime(flightdate, '%Y-%m') = '2000-01'
"""

EXPORT_BY_CITY = """
    SELECT coalesce(origincityname, '') AS partition_value, url_encode(replace(partition_value, '/', '_')) AS tag,
        count(*) AS row_count, count(*) FILTER (tail_number IS NULL) AS null_tails,
        count(*) FILTER (tail_number = '') AS empty_tails, min(flightdate) AS first_date, max(flightdate) AS last_date,
        coalesce(sum(depdelay), 0)::BIGINT AS depdelay_sum
    FROM flights GROUP BY partition_value
"""

DELAYS_BY_CARRIER = f"""
    WITH {_FLIGHTS} SELECT carrier, count(*) AS delayed FROM f WHERE late AND year = 2007 GROUP BY ALL
"""

FLIGHTS_BY_YEAR = (
    f"WITH {_FLIGHTS} SELECT year, count(*) AS flights FROM f GROUP BY ALL"
)

_CARRIER_SHARES = f"""
    WITH {_FLIGHTS} SELECT carrier, count(*) AS flights, {_DELAYED} AS delayed, 100 * delayed / count(*) AS delayed_pct
    FROM f
"""

CARRIERS_DELAYED_IN_YEAR = (
    f"{_CARRIER_SHARES} WHERE year = 2007 GROUP BY carrier HAVING delayed > 0"
)

CARRIERS_DELAYED_IN_YEARS = f"{_CARRIER_SHARES} WHERE year BETWEEN 2000 AND 2008 GROUP BY carrier HAVING delayed > 0"

ALL_TIME_CARRIER_RANKING = f"{_CARRIER_SHARES} GROUP BY carrier"

YEARS_WITH_DELAYS = (
    f"SELECT year, delayed_pct FROM ({YEARLY_DELAY_PCT}) WHERE delayed > 0"
)

ALL_TIME_BEST_CONNECTED = f"SELECT destcityname, origin_cities FROM ({BEST_CONNECTED_CITIES}) WHERE period = 'all'"
