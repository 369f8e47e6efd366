-- Shortlisted cars with ten bucket scores and the weighted score (DuckDB),
-- from plain percent_rank windows over the whole shortlist.
SELECT *,
    year_from_s + weight_s + acc_s + cc_s
        + (CAST(3 AS DOUBLE) * fuel_avg_s) * fuel_reports_count_s
        + CAST(1 AS DOUBLE) * trunk_s
        + (CAST(3.5 AS DOUBLE) * rating_s) * rating_count_s AS score
FROM (
    SELECT *,
        CAST(CASE WHEN p_acc >= 0.75 THEN 1.5 WHEN p_acc > 0.5 THEN 1.25 WHEN p_acc > 0.25 THEN 1.0 ELSE 0.75 END AS DOUBLE) AS acc_s,
        CAST(CASE WHEN p_cc >= 0.75 THEN 1.5 WHEN p_cc > 0.5 THEN 1.25 WHEN p_cc > 0.25 THEN 1.0 ELSE 0.75 END AS DOUBLE) AS cc_s,
        CAST(CASE WHEN p_fuel_avg >= 0.75 THEN 1.5 WHEN p_fuel_avg > 0.5 THEN 1.25 WHEN p_fuel_avg > 0.25 THEN 1.0 ELSE 0.75 END AS DOUBLE) AS fuel_avg_s,
        CAST(CASE WHEN p_fuel_reports_count >= 0.75 THEN 1.1 WHEN p_fuel_reports_count > 0.5 THEN 1.0 WHEN p_fuel_reports_count > 0.25 THEN 0.9 ELSE 0.8 END AS DOUBLE) AS fuel_reports_count_s,
        CAST(CASE WHEN p_trunk >= 0.75 THEN 1.5 WHEN p_trunk > 0.5 THEN 1.25 WHEN p_trunk > 0.25 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS trunk_s,
        CAST(CASE WHEN p_rating >= 0.75 THEN 1.5 WHEN p_rating > 0.5 THEN 1.25 WHEN p_rating > 0.25 THEN 1.0 ELSE 0.75 END AS DOUBLE) AS rating_s,
        CAST(CASE WHEN p_rating_count >= 0.75 THEN 1.1 WHEN p_rating_count > 0.5 THEN 1.0 WHEN p_rating_count > 0.25 THEN 0.9 ELSE 0.8 END AS DOUBLE) AS rating_count_s,
        CAST(CASE WHEN p_weight >= 0.75 THEN 1.5 WHEN p_weight > 0.5 THEN 1.25 WHEN p_weight > 0.25 THEN 1.0 ELSE 0.75 END AS DOUBLE) AS weight_s,
        CAST(CASE WHEN p_vmax >= 0.75 THEN 1.5 WHEN p_vmax > 0.5 THEN 1.25 WHEN p_vmax > 0.25 THEN 1.0 ELSE 0.75 END AS DOUBLE) AS vmax_s,
        CAST(CASE WHEN p_year_from >= 0.75 THEN 1.5 WHEN p_year_from > 0.5 THEN 1.25 WHEN p_year_from > 0.25 THEN 1.0 ELSE 0.75 END AS DOUBLE) AS year_from_s
    FROM (
        SELECT *,
            percent_rank() OVER (ORDER BY acc DESC) AS p_acc,
            percent_rank() OVER (ORDER BY cc DESC) AS p_cc,
            percent_rank() OVER (ORDER BY fuel_avg DESC) AS p_fuel_avg,
            percent_rank() OVER (ORDER BY fuel_reports_count ASC) AS p_fuel_reports_count,
            percent_rank() OVER (ORDER BY trunk ASC) AS p_trunk,
            percent_rank() OVER (ORDER BY rating ASC) AS p_rating,
            percent_rank() OVER (ORDER BY rating_count ASC) AS p_rating_count,
            percent_rank() OVER (ORDER BY weight DESC) AS p_weight,
            percent_rank() OVER (ORDER BY vmax ASC) AS p_vmax,
            percent_rank() OVER (ORDER BY year_from DESC) AS p_year_from
        FROM shortlisted
    ) ranked
) bucketed
