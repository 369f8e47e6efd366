-- Five-seat petrol cars.
SELECT * FROM car_records WHERE seats = 5 AND fuel = 'benzynowy'
