-- Every stored JSON line with a corrupt flag and its 22 record fields
-- (DuckDB). A line is well-formed when it is one JSON object whose record
-- keys hold values of their declared JSON types or null.
SELECT line_id, crawl_id, line_no, line, corrupt,
    CASE WHEN NOT corrupt THEN CAST(line->>'url' AS VARCHAR) END AS url,
    CASE WHEN NOT corrupt THEN CAST(line->>'name' AS VARCHAR) END AS name,
    CASE WHEN NOT corrupt THEN CAST(line->>'doors' AS BIGINT) END AS doors,
    CASE WHEN NOT corrupt THEN CAST(line->>'seats' AS BIGINT) END AS seats,
    CASE WHEN NOT corrupt THEN CAST(line->>'length' AS BIGINT) END AS length,
    CASE WHEN NOT corrupt THEN CAST(line->>'width' AS BIGINT) END AS width,
    CASE WHEN NOT corrupt THEN CAST(line->>'height' AS BIGINT) END AS height,
    CASE WHEN NOT corrupt THEN CAST(line->>'trunk' AS BIGINT) END AS trunk,
    CASE WHEN NOT corrupt THEN CAST(line->>'year-from' AS BIGINT) END AS year_from,
    CASE WHEN NOT corrupt THEN CAST(line->>'year-to' AS BIGINT) END AS year_to,
    CASE WHEN NOT corrupt THEN CAST(line->>'cc' AS BIGINT) END AS cc,
    CASE WHEN NOT corrupt THEN CAST(line->>'fuel' AS VARCHAR) END AS fuel,
    CASE WHEN NOT corrupt THEN CAST(line->>'hp' AS BIGINT) END AS hp,
    CASE WHEN NOT corrupt THEN CAST(line->>'vmax' AS BIGINT) END AS vmax,
    CASE WHEN NOT corrupt THEN CAST(line->>'acc' AS DOUBLE) END AS acc,
    CASE WHEN NOT corrupt THEN CAST(line->>'weight' AS BIGINT) END AS weight,
    CASE WHEN NOT corrupt THEN CAST(line->>'fuel-reports-count' AS BIGINT) END AS fuel_reports_count,
    CASE WHEN NOT corrupt THEN CAST(line->>'fuel-avg' AS DOUBLE) END AS fuel_avg,
    CASE WHEN NOT corrupt THEN CAST(line->>'lpg-fuel-avg' AS DOUBLE) END AS lpg_fuel_avg,
    CASE WHEN NOT corrupt THEN CAST(line->>'lpg-reports-count' AS BIGINT) END AS lpg_reports_count,
    CASE WHEN NOT corrupt THEN CAST(line->>'rating-count' AS BIGINT) END AS rating_count,
    CASE WHEN NOT corrupt THEN CAST(line->>'rating' AS DOUBLE) END AS rating
FROM (
    SELECT *,
        NOT CASE WHEN json_valid(line) THEN (
            json_type(line) = 'OBJECT'
            AND coalesce(json_type(line, '$."url"'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(line, '$."name"'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(line, '$."doors"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."seats"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."length"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."width"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."height"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."trunk"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."year-from"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."year-to"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."cc"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."fuel"'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(line, '$."hp"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."vmax"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."acc"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
            AND coalesce(json_type(line, '$."weight"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."fuel-reports-count"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."fuel-avg"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
            AND coalesce(json_type(line, '$."lpg-fuel-avg"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
            AND coalesce(json_type(line, '$."lpg-reports-count"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."rating-count"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
            AND coalesce(json_type(line, '$."rating"'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
        ) ELSE false END AS corrupt
    FROM record_lines
) typed
