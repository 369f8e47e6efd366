-- One current record per URL: the typed table first, then runs by start
-- time, within a run by line number; the last source's whole record wins.
WITH sources AS (
    SELECT url, name, doors, seats, length, width, height, trunk, year_from, year_to, cc, fuel, hp, vmax, acc, weight, fuel_reports_count, fuel_avg, lpg_fuel_avg, lpg_reports_count, rating_count, rating, CAST(NULL AS BIGINT) AS source_crawl_id, 0 AS src,
        CAST(NULL AS TIMESTAMPTZ) AS started, CAST(NULL AS BIGINT) AS line_no, CAST(NULL AS BIGINT) AS line_id
    FROM car_records
    UNION ALL
    SELECT l.url, l.name, l.doors, l.seats, l.length, l.width, l.height, l.trunk, l.year_from, l.year_to, l.cc, l.fuel, l.hp, l.vmax, l.acc, l.weight, l.fuel_reports_count, l.fuel_avg, l.lpg_fuel_avg, l.lpg_reports_count, l.rating_count, l.rating, l.crawl_id, 1, r.started_at, l.line_no, l.line_id
    FROM scanned_lines l LEFT JOIN crawl_runs r ON r.crawl_id = l.crawl_id
    WHERE NOT l.corrupt
)
SELECT url, name, doors, seats, length, width, height, trunk, year_from, year_to, cc, fuel, hp, vmax, acc, weight, fuel_reports_count, fuel_avg, lpg_fuel_avg, lpg_reports_count, rating_count, rating, source_crawl_id
FROM sources
QUALIFY row_number() OVER (
    PARTITION BY url
    ORDER BY src DESC, started DESC NULLS LAST, source_crawl_id DESC NULLS LAST,
        line_no DESC NULLS LAST, line_id DESC NULLS LAST, name DESC NULLS LAST, doors DESC NULLS LAST, seats DESC NULLS LAST, length DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, trunk DESC NULLS LAST, year_from DESC NULLS LAST, year_to DESC NULLS LAST, cc DESC NULLS LAST, fuel DESC NULLS LAST, hp DESC NULLS LAST, vmax DESC NULLS LAST, acc DESC NULLS LAST, weight DESC NULLS LAST, fuel_reports_count DESC NULLS LAST, fuel_avg DESC NULLS LAST, lpg_fuel_avg DESC NULLS LAST, lpg_reports_count DESC NULLS LAST, rating_count DESC NULLS LAST, rating DESC NULLS LAST
) = 1
