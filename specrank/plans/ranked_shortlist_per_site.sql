-- The flagship ranking within each site: ranks, score and top 100 per site.
WITH sl AS (
    SELECT *, split_part(url, '/', 1) || '//' || split_part(url, '/', 3) AS site FROM shortlisted
),
ranked AS (
    SELECT *,
        percent_rank() OVER (PARTITION BY site ORDER BY acc DESC) AS p_acc,
        percent_rank() OVER (PARTITION BY site ORDER BY cc DESC) AS p_cc,
        percent_rank() OVER (PARTITION BY site ORDER BY fuel_avg DESC) AS p_fuel_avg,
        percent_rank() OVER (PARTITION BY site ORDER BY fuel_reports_count ASC) AS p_frc,
        percent_rank() OVER (PARTITION BY site ORDER BY trunk ASC) AS p_trunk,
        percent_rank() OVER (PARTITION BY site ORDER BY rating ASC) AS p_rating,
        percent_rank() OVER (PARTITION BY site ORDER BY rating_count ASC) AS p_rc,
        percent_rank() OVER (PARTITION BY site ORDER BY weight DESC) AS p_weight,
        percent_rank() OVER (PARTITION BY site ORDER BY year_from DESC) AS p_year
    FROM sl
),
b AS (
    SELECT *,
        CASE WHEN p_acc >= 0.75 THEN 1.5 WHEN p_acc > 0.5 THEN 1.25 WHEN p_acc > 0.25 THEN 1.0 ELSE 0.75 END::DOUBLE AS acc_s,
        CASE WHEN p_cc >= 0.75 THEN 1.5 WHEN p_cc > 0.5 THEN 1.25 WHEN p_cc > 0.25 THEN 1.0 ELSE 0.75 END::DOUBLE AS cc_s,
        CASE WHEN p_fuel_avg >= 0.75 THEN 1.5 WHEN p_fuel_avg > 0.5 THEN 1.25 WHEN p_fuel_avg > 0.25 THEN 1.0 ELSE 0.75 END::DOUBLE AS fuel_avg_s,
        CASE WHEN p_frc >= 0.75 THEN 1.1 WHEN p_frc > 0.5 THEN 1.0 WHEN p_frc > 0.25 THEN 0.9 ELSE 0.8 END::DOUBLE AS frc_s,
        CASE WHEN p_trunk >= 0.75 THEN 1.5 WHEN p_trunk > 0.5 THEN 1.25 WHEN p_trunk > 0.25 THEN 1.0 ELSE 0.0 END::DOUBLE AS trunk_s,
        CASE WHEN p_rating >= 0.75 THEN 1.5 WHEN p_rating > 0.5 THEN 1.25 WHEN p_rating > 0.25 THEN 1.0 ELSE 0.75 END::DOUBLE AS rating_s,
        CASE WHEN p_rc >= 0.75 THEN 1.1 WHEN p_rc > 0.5 THEN 1.0 WHEN p_rc > 0.25 THEN 0.9 ELSE 0.8 END::DOUBLE AS rc_s,
        CASE WHEN p_weight >= 0.75 THEN 1.5 WHEN p_weight > 0.5 THEN 1.25 WHEN p_weight > 0.25 THEN 1.0 ELSE 0.75 END::DOUBLE AS weight_s,
        CASE WHEN p_year >= 0.75 THEN 1.5 WHEN p_year > 0.5 THEN 1.25 WHEN p_year > 0.25 THEN 1.0 ELSE 0.75 END::DOUBLE AS year_s
    FROM ranked
),
s AS (
    SELECT *, year_s + weight_s + acc_s + cc_s + (3.0::DOUBLE * fuel_avg_s) * frc_s + 1.0::DOUBLE * trunk_s
              + (3.5::DOUBLE * rating_s) * rc_s AS score
    FROM b
),
n AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY site
        ORDER BY score DESC, url ASC,
            name ASC NULLS FIRST, doors ASC NULLS FIRST, seats ASC NULLS FIRST,
            length ASC NULLS FIRST, width ASC NULLS FIRST, height ASC NULLS FIRST,
            trunk ASC NULLS FIRST, year_from ASC NULLS FIRST, year_to ASC NULLS FIRST,
            cc ASC NULLS FIRST, fuel ASC NULLS FIRST, hp ASC NULLS FIRST,
            vmax ASC NULLS FIRST, acc ASC NULLS FIRST, weight ASC NULLS FIRST,
            fuel_reports_count ASC NULLS FIRST, fuel_avg ASC NULLS FIRST,
            lpg_fuel_avg ASC NULLS FIRST, lpg_reports_count ASC NULLS FIRST,
            rating_count ASC NULLS FIRST, rating ASC NULLS FIRST) AS BIGINT) AS no
    FROM s
)
SELECT site, no, name, format('{:,.2f}', score) AS score, year_from AS "from", year_to AS "to",
    cc, acc, vmax, hp, weight, trunk, length,
    CAST(fuel_avg AS VARCHAR) || '(' || CAST(fuel_reports_count AS VARCHAR) || ')' AS fuel_avg,
    CAST(lpg_fuel_avg AS VARCHAR) || '(' || CAST(lpg_reports_count AS VARCHAR) || ')' AS lpg,
    CAST(rating AS VARCHAR) || '(' || CAST(rating_count AS VARCHAR) || ')' AS rating,
    doors
FROM n WHERE no <= 100
