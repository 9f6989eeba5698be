WITH used AS (
    SELECT unnest([service_date, end_date]) AS day FROM services
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM used
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date,
    year(day)::INT AS calendar_year, quarter(day)::INT AS calendar_quarter,
    month(day)::INT AS calendar_month, day(day)::INT AS day_of_month,
    isodow(day)::INT AS iso_weekday, isodow(day) > 5 AS is_weekend
FROM calendar
