-- Cars passing every shortlist condition (DuckDB); a null fails a test.
SELECT *
FROM car_records
WHERE NOT contains(name, 'Renault Thalia')
  AND NOT contains(name, 'Dacia Logan')
  AND NOT contains(name, 'Nissan Note')
  AND NOT contains(name, 'Sedan')
  AND NOT contains(name, 'Kombi')
  AND NOT contains(name, 'Tourer')
  AND NOT contains(name, 'Wagon')
  AND NOT contains(name, 'Variant')
  AND seats = 5
  AND doors >= 5
  AND fuel = 'benzynowy'
  AND cc <= 1850
  AND acc < 12.0
  AND fuel_avg IS NOT NULL
  AND trunk IS NOT NULL AND trunk >= 385
  AND rating IS NOT NULL AND rating >= 4
  AND weight <= 1400
  AND hp < 150 AND hp > 80
  AND year_from >= 2008 AND year_from <= 2013
  AND rating_count >= 5
  AND fuel_reports_count >= 5
  AND length >= 3850 AND length <= 4500
  AND vmax >= 180
