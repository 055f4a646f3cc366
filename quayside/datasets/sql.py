"""Independent DuckDB reference queries that tests use to verify the dump and copy jobs."""

DUMPED_PARTITIONS = """
    SELECT table_name, partition_value, url_encode(replace(partition_value, '/', '_')) AS tag, count(*) AS row_count
    FROM (
        SELECT 'weather_obs' AS table_name, strftime(weather_date, '%Y%m') AS partition_value FROM weather_obs
        UNION ALL SELECT 'wine_samples', class::VARCHAR FROM wine_samples
        UNION ALL SELECT 'flower_samples', species FROM flower_samples
        UNION ALL SELECT 'airports', 'all' FROM airports)
    GROUP BY ALL
"""

COPIED_WEATHER = "SELECT * FROM weather_obs"

COPIED_PRODUCT_LINES = """
    SELECT timestamp, userid, sessionid, path1, path2, ref_domain, line::INT AS line, products[line].id AS product_id,
        products[line].price AS price, products[line].quantity AS quantity, products[line].category AS category
    FROM (SELECT *, unnest(IF(len(products) = 0, [NULL], range(1, len(products) + 1))) AS line FROM page_hits)
"""

# File counts and sizes are omitted because they depend on the writer.
STORED_PARTITIONS = """
    SELECT table_name, IF(table_name = 'flights', 'all', strftime(day, '%Y%m')) AS partition_id,
        count(*) AS row_count, min(day) AS min_date, max(day) AS max_date
    FROM (
        SELECT 'page_hits' AS table_name, date AS day FROM page_hits
        UNION ALL SELECT 'weather_obs', weather_date FROM weather_obs
        UNION ALL SELECT 'flights', flightdate FROM flights)
    GROUP BY ALL
"""
