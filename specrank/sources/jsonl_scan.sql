-- Every stored line: ids, corrupt flag and the record fields.
SELECT line_id, crawl_id, line_no, corrupt, url, name, doors, seats, length, width, height, trunk, year_from, year_to, cc, fuel, hp, vmax, acc, weight, fuel_reports_count, fuel_avg, lpg_fuel_avg, lpg_reports_count, rating_count, rating
FROM scanned_lines
