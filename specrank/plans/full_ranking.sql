-- Every shortlisted car as a numbered report row, with its url.
SELECT
    url, no, name, format('{:,.2f}', score) AS score, year_from AS "from", year_to AS "to",
    cc, acc, vmax, hp, weight, trunk, length,
    CAST(fuel_avg AS VARCHAR) || '(' || CAST(fuel_reports_count AS VARCHAR) || ')' AS fuel_avg,
    CAST(lpg_fuel_avg AS VARCHAR) || '(' || CAST(lpg_reports_count AS VARCHAR) || ')' AS lpg,
    CAST(rating AS VARCHAR) || '(' || CAST(rating_count AS VARCHAR) || ')' AS rating,
    doors
FROM numbered
