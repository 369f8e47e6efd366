-- Per shortlist condition: rows failing it and rows failing only it.
WITH flags AS (
    SELECT
        coalesce(contains(name, 'Renault Thalia'), true) AS name_not_renault_thalia,
        coalesce(contains(name, 'Dacia Logan'), true) AS name_not_dacia_logan,
        coalesce(contains(name, 'Nissan Note'), true) AS name_not_nissan_note,
        coalesce(contains(name, 'Sedan'), true) AS name_not_sedan,
        coalesce(contains(name, 'Kombi'), true) AS name_not_kombi,
        coalesce(contains(name, 'Tourer'), true) AS name_not_tourer,
        coalesce(contains(name, 'Wagon'), true) AS name_not_wagon,
        coalesce(contains(name, 'Variant'), true) AS name_not_variant,
        coalesce(NOT (seats = 5), true) AS seats_eq_5,
        coalesce(NOT (doors >= 5), true) AS doors_ge_5,
        coalesce(NOT (fuel = 'benzynowy'), true) AS fuel_eq_benzynowy,
        coalesce(NOT (cc <= 1850), true) AS cc_le_1850,
        coalesce(NOT (acc < 12.0), true) AS acc_lt_12,
        fuel_avg IS NULL AS fuel_avg_not_null,
        trunk IS NULL AS trunk_not_null,
        coalesce(NOT (trunk >= 385), true) AS trunk_ge_385,
        rating IS NULL AS rating_not_null,
        coalesce(NOT (rating >= 4), true) AS rating_ge_4,
        coalesce(NOT (weight <= 1400), true) AS weight_le_1400,
        coalesce(NOT (hp < 150), true) AS hp_lt_150,
        coalesce(NOT (hp > 80), true) AS hp_gt_80,
        coalesce(NOT (year_from >= 2008), true) AS year_from_ge_2008,
        coalesce(NOT (year_from <= 2013), true) AS year_from_le_2013,
        coalesce(NOT (rating_count >= 5), true) AS rating_count_ge_5,
        coalesce(NOT (fuel_reports_count >= 5), true) AS fuel_reports_count_ge_5,
        coalesce(NOT (length >= 3850), true) AS length_ge_3850,
        coalesce(NOT (length <= 4500), true) AS length_le_4500,
        coalesce(NOT (vmax >= 180), true) AS vmax_ge_180
    FROM car_records
),
long AS (
    SELECT row_number() OVER () AS rid, * FROM flags
),
unpivoted AS (
    UNPIVOT long ON COLUMNS(* EXCLUDE (rid)) INTO NAME condition VALUE failed
),
per_row AS (
    SELECT rid, sum(CAST(failed AS INTEGER)) AS n FROM unpivoted GROUP BY rid
)
SELECT condition,
       CAST(sum(CAST(failed AS INTEGER)) AS BIGINT) AS failed,
       CAST(sum(CASE WHEN failed AND n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS only_reason
FROM unpivoted JOIN per_row USING (rid)
GROUP BY condition
