-- Cars inside every numeric bound of the shortlist.
SELECT * FROM car_records
WHERE doors >= 5 AND cc <= 1850 AND acc < 12.0 AND trunk >= 385 AND rating >= 4
  AND weight <= 1400 AND hp > 80 AND hp < 150 AND year_from >= 2008 AND year_from <= 2013
  AND rating_count >= 5 AND fuel_reports_count >= 5 AND length >= 3850 AND length <= 4500
  AND vmax >= 180
