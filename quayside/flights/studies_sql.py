"""Independent DuckDB reference queries, used by tests to verify the flight studies."""

from quayside.flights.sql import CHECKED_CELLS

_CARRIER = "coalesce(iata_code_reporting_airline, '') AS carrier"
_ROUTE = "coalesce(origin, '') AS origin, coalesce(dest, '') AS dest"
_YEAR = "year(flightdate)::INT AS year"
_DELAYS = f"SELECT flightdate, {_CARRIER}, {_ROUTE}, depdelay FROM flights WHERE depdelay NOTNULL"
_ORDER_BY_DELAY_DESC = "ORDER BY depdelay DESC, flightdate, carrier, origin, dest"

SLIM_FLIGHTS = """
    SELECT COLUMNS(lambda c: NOT regexp_full_match(c, 'year|quarter|month|dayof.*|div[1-5].*')),
        coalesce(array_to_string(
            [a FOR a IN [div1airport, div2airport, div3airport, div4airport, div5airport] IF a <> ''], ' '), '')
            AS diverted_to
    FROM flights
"""

MISFILED_CALENDARS = f"""
    SELECT {_YEAR}, count(*) AS flights,
        count(*) FILTER (f.year IS DISTINCT FROM year(flightdate)) AS wrong_year,
        count(*) FILTER (quarter IS DISTINCT FROM quarter(flightdate)) AS wrong_quarter,
        count(*) FILTER (month IS DISTINCT FROM month(flightdate)) AS wrong_month,
        count(*) FILTER (dayofmonth IS DISTINCT FROM day(flightdate)) AS wrong_dayofmonth,
        count(*) FILTER (dayofweek IS DISTINCT FROM isodow(flightdate)) AS wrong_dayofweek
    FROM flights f GROUP BY 1
"""

# A null airline defaults to '', which matches no carrier code and is rejected as 'unknown_code'.
LOAD_OUTCOMES = f"""
    WITH {CHECKED_CELLS}
    SELECT reason, count(*) AS flights
    FROM (
        SELECT coalesce(string_agg(column_name || ': ' || rule, '; ' ORDER BY column_name)
            FILTER (rule <> 'missing'), '') AS reason
        FROM (
            SELECT * REPLACE (IF(column_name = 'reporting_airline' AND rule NOTNULL, 'unknown_code', rule) AS rule)
            FROM checked)
        GROUP BY n)
    GROUP BY ALL
"""

IMPLAUSIBLE_FLIGHTS = f"""
    SELECT flightdate, {_CARRIER}, origin, dest, crsdeptime, arrtime, taxiout, airtime, taxiin,
        actualelapsedtime, cancelled
    FROM flights
    WHERE least(airtime - 1, taxiout, taxiin, actualelapsedtime - airtime) < 0
        OR crsdeptime < 1 OR crsdeptime > 2400 OR crsdeptime % 100 > 59
        OR origin = dest OR (cancelled <> 0 AND arrtime NOTNULL) OR flightdate <= DATE '1987-09-30'
"""

UNUSUAL_CODES = """
    SELECT *, count(*) AS flights
    FROM (SELECT coalesce(COLUMNS(['reporting_airline', 'origin', 'cancellationcode']), '') FROM flights)
    WHERE length(reporting_airline) <> 2 OR length(origin) <> 3 OR NOT regexp_full_match(cancellationcode, '[A-D]?')
    GROUP BY ALL
"""

CITY_NAME_SPELLINGS = """
    SELECT trim(regexp_extract(name, '^[^,/]*'), ' ') || ', ' || trim(regexp_extract(name, ',([^,]*)', 1), ' ') AS city,
        count(DISTINCT name) AS spellings, count(*) AS flights
    FROM (SELECT coalesce(origincityname, '') AS name FROM flights) GROUP BY ALL
"""

FLIGHT_OUTCOMES = f"""
    SELECT {_YEAR},
        CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted' WHEN arrdelay > 14 THEN 'late'
            WHEN arrdelay < 0 THEN 'early' ELSE 'on time' END AS outcome,
        count(*) AS flights
    FROM flights GROUP BY 1, 2
"""

CANCELLATION_CAUSES = f"""
    SELECT {_CARRIER},
        CASE cancellationcode WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' WHEN 'C' THEN 'air system'
            WHEN 'D' THEN 'security' ELSE 'unknown' END AS cause,
        count(*) AS flights
    FROM flights WHERE cancelled = 1 GROUP BY 1, 2
"""

DISRUPTION_RATES = """
    SELECT month, c AS cancelled, c / n AS cancelled_rate, d AS diverted, d / n AS diverted_rate
    FROM (
        SELECT month(flightdate)::INT AS month, count(*) AS n, count(*) FILTER (cancelled = 1) AS c,
            count(*) FILTER (diverted = 1) AS d
        FROM flights GROUP BY 1)
"""

TRAFFIC_BY_CALENDAR_DAY = """
    SELECT quarter(flightdate)::INT AS quarter, month(flightdate)::INT AS month, day(flightdate)::INT AS dayofmonth,
        count(*) AS flights, count(*) FILTER (dayname(flightdate) LIKE 'S%') AS weekend_flights,
        count(DISTINCT year(flightdate)) AS years
    FROM flights GROUP BY 1, 2, 3
"""

TAKEOFF_HOURS = """
    SELECT lpad(wheelsoff, 4, '0')[:2]::INT % 24 AS hour, count(*) AS flights
    FROM flights WHERE regexp_full_match(wheelsoff, '[0-9]{1,4}') GROUP BY 1
"""

DAYS_BY_DELAY = """
    SELECT flightdate, count(*) AS flights, coalesce(sum(depdelayminutes), 0)::BIGINT AS delay_minutes
    FROM flights GROUP BY 1 ORDER BY 3 DESC, 1
"""

LONGEST_DELAYS = f"FROM ({_DELAYS}) {_ORDER_BY_DELAY_DESC} LIMIT 100"

LONGEST_DELAYS_PER_CARRIER = f"FROM ({_DELAYS}) QUALIFY row_number() OVER (PARTITION BY carrier {_ORDER_BY_DELAY_DESC}) <= 3"

CHRONICALLY_LATE_ROUTES = f"""
    SELECT {_ROUTE}, 100 * count(*) FILTER (depdelay > 10) / count(*) AS delayed_pct
    FROM flights GROUP BY 1, 2 HAVING count(*) >= 5 AND delayed_pct > 25
"""

TIME_MADE_UP = f"""
    SELECT {_CARRIER}, sum(depdelay)::BIGINT AS left_late, sum(arrdelay)::BIGINT AS came_late,
        sum(depdelay - arrdelay)::BIGINT AS made_up, 100 * sum(depdelay - arrdelay) / sum(depdelay) AS made_up_pct
    FROM flights WHERE depdelay > 0 AND arrdelay NOTNULL GROUP BY 1
"""

CARRIER_DISTANCES = f"""
    SELECT {_CARRIER}, {_YEAR}, count(*) AS flights, min(distance) AS min_miles, max(distance) AS max_miles,
        sum(distance)::BIGINT AS sum_miles, avg(distance) AS avg_miles
    FROM flights GROUP BY 1, 2
"""

CRUISING_SPEEDS = """
    SELECT distance // 250 * 250 AS from_miles, count(*) AS flights,
        round_even(6000 * sum(distance) / sum(airtime), 0) / 100 AS mph
    FROM flights WHERE airtime > 0 AND distance > 0 GROUP BY 1
"""

FLEET_SIZES = f"""
    SELECT {_CARRIER}, {_YEAR}, count(DISTINCT tail_number) AS aircraft
    FROM flights WHERE tail_number <> '' GROUP BY 1, 2
"""

ROUTE_NETWORK = f"SELECT DISTINCT {_CARRIER}, {_ROUTE} FROM flights"

AIRPORT_BALANCE = """
    SELECT airport, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
        departures - arrivals AS gap
    FROM (SELECT unnest([origin, dest]) AS airport, unnest([true, false]) AS leaves FROM flights)
    WHERE airport NOTNULL GROUP BY airport HAVING least(departures, arrivals) > 0
"""

AIRPORT_MOVEMENTS = """
    SELECT coalesce(a, '') AS airport, coalesce(b, '') AS time_block, count(*) AS movements
    FROM (SELECT unnest([origin, dest]) AS a, unnest([deptimeblk, arrtimeblk]) AS b FROM flights) GROUP BY ALL
"""

ARRIVALS_BY_AIRPORT_NAME = """
    SELECT *, coalesce(
        (SELECT arg_min(name, airport_id) FROM airports WHERE airports.code = nullif(f.code, '')),
        'unlisted ' || code) AS name
    FROM (SELECT coalesce(dest, '') AS code, count(*) AS flights FROM flights GROUP BY 1) f
"""
