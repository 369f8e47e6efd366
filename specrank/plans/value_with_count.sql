-- value(count) report texts of every car record.
SELECT url,
    CAST(fuel_avg AS VARCHAR) || '(' || CAST(fuel_reports_count AS VARCHAR) || ')' AS fuel_avg_text,
    CAST(lpg_fuel_avg AS VARCHAR) || '(' || CAST(lpg_reports_count AS VARCHAR) || ')' AS lpg_text,
    CAST(rating AS VARCHAR) || '(' || CAST(rating_count AS VARCHAR) || ')' AS rating_text
FROM car_records
