-- Cars with a fuel average, a trunk size and a rating.
SELECT * FROM car_records WHERE fuel_avg IS NOT NULL AND trunk IS NOT NULL AND rating IS NOT NULL
