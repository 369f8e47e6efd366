-- Scored cars numbered by score descending, url ascending, then the other
-- record columns ascending with nulls first (DuckDB).
SELECT *,
    CAST(row_number() OVER (
        ORDER BY score DESC, url ASC,
            name ASC NULLS FIRST, doors ASC NULLS FIRST, seats ASC NULLS FIRST,
            length ASC NULLS FIRST, width ASC NULLS FIRST, height ASC NULLS FIRST,
            trunk ASC NULLS FIRST, year_from ASC NULLS FIRST, year_to ASC NULLS FIRST,
            cc ASC NULLS FIRST, fuel ASC NULLS FIRST, hp ASC NULLS FIRST,
            vmax ASC NULLS FIRST, acc ASC NULLS FIRST, weight ASC NULLS FIRST,
            fuel_reports_count ASC NULLS FIRST, fuel_avg ASC NULLS FIRST,
            lpg_fuel_avg ASC NULLS FIRST, lpg_reports_count ASC NULLS FIRST,
            rating_count ASC NULLS FIRST, rating ASC NULLS FIRST
    ) AS BIGINT) AS no
FROM scored
