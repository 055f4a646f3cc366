"""Independent DuckDB reference query that tests compare against the weather job's output."""

MONTHLY_WEATHER = """
    SELECT strftime(weather_date, '%Y%m')::INT AS month, count(*) AS readings,
        count(DISTINCT station_id) AS stations, min(min_temperature) AS coldest, max(max_temperature) AS warmest
    FROM weather_obs GROUP BY ALL
"""
