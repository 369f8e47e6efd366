-- Cars whose name contains none of the excluded terms (case-sensitive).
SELECT * FROM car_records
WHERE NOT contains(name, 'Renault Thalia') AND NOT contains(name, 'Dacia Logan')
  AND NOT contains(name, 'Nissan Note') AND NOT contains(name, 'Sedan')
  AND NOT contains(name, 'Kombi') AND NOT contains(name, 'Tourer')
  AND NOT contains(name, 'Wagon') AND NOT contains(name, 'Variant')
