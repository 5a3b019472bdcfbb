-- Calendar of every day from 2022-01-01 to 2030-12-31.
SELECT (date_diff('day', DATE '2022-01-01', d) + 1)::INT AS date_id, d AS date, year(d) AS calendar_year,
       month(d) AS calendar_month, day(d) AS calendar_day, monthname(d) AS month_name, dayname(d) AS day_name,
       CASE WHEN month(d) >= 8 THEN year(d) ELSE year(d) - 1 END::VARCHAR || '-' || (CASE WHEN month(d) >= 8 THEN year(d) ELSE year(d) - 1 END + 1)::VARCHAR AS school_year, ((month(d) - 9 + 12) % 12 + 1)::INT AS school_month,
       CASE WHEN month(d) IN (7, 8) THEN 0 ELSE 1 END AS is_school_period
FROM (SELECT unnest(range(DATE '2022-01-01', DATE '2031-01-01', INTERVAL 1 DAY))::DATE AS d)
