-- Shortlisted cars with their ten criterion scores.
SELECT url, name, doors, seats, length, width, height, trunk, year_from, year_to, cc, fuel, hp, vmax,
       acc, weight, fuel_reports_count, fuel_avg, lpg_fuel_avg, lpg_reports_count, rating_count, rating,
       acc_s, cc_s, fuel_avg_s, fuel_reports_count_s, trunk_s, rating_s, rating_count_s, weight_s,
       vmax_s, year_from_s
FROM scored
