-- Student revenue of each calendar month over all years.
WITH fam AS (
    SELECT DISTINCT school_year, guardian_id, run_id, CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN try_strptime(invoice_date, '%Y%m%d')::DATE END AS invoice_date
    FROM family_invoice_export
), pi AS (
    SELECT school_year, CASE WHEN pupil_id = 575 THEN 668 ELSE pupil_id END AS pupil_id, guardian_id, run_id,
           CASE WHEN school_year = '2024-2025' AND class_id = 11 THEN 25
                WHEN school_year = '2024-2025' AND class_id = 9 THEN 24
                WHEN school_year = '2024-2025' AND class_id = 23 THEN 26
                ELSE class_id END AS class_id,
           CASE WHEN meal_plan_id = 0 THEN 2 ELSE meal_plan_id END AS meal_plan_id,
           TRY_CAST(amount_due AS DECIMAL(18,2)) AS total
    FROM pupil_invoice_export
), f AS (
    SELECT DISTINCT pi.*, fam.invoice_date
    FROM pi JOIN fam ON pi.school_year = fam.school_year AND pi.guardian_id = fam.guardian_id AND pi.run_id = fam.run_id
    WHERE pi.pupil_id <> 0 AND fam.invoice_date IS NOT NULL
), s AS (
    SELECT month(invoice_date) AS m, SUM(total) AS revenue, count(DISTINCT year(invoice_date)) AS year_count FROM f GROUP BY 1
)
SELECT monthname(make_date(2000, t.m::INT, 1)) AS month_name, t.m::INT AS calendar_month, revenue::DECIMAL(28,2) AS revenue,
       coalesce(year_count, 0)::BIGINT AS year_count, revenue::DOUBLE / nullif((SELECT SUM(revenue) FROM s), 0)::DOUBLE AS revenue_share
FROM range(1, 13) t(m) LEFT JOIN s ON s.m = t.m
