-- The shortlist: every record column of the shortlisted cars.
SELECT url, name, doors, seats, length, width, height, trunk, year_from, year_to, cc, fuel, hp, vmax,
       acc, weight, fuel_reports_count, fuel_avg, lpg_fuel_avg, lpg_reports_count, rating_count, rating
FROM shortlisted
