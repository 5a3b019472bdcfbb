-- Monthly student revenue with year-to-date, prior year, change and percentage.
WITH fam AS (
    SELECT DISTINCT school_year, guardian_id, run_id, CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN try_strptime(invoice_date, '%Y%m%d')::DATE END AS invoice_date
    FROM family_invoice_export
),
pi AS (
    SELECT school_year,
           CASE WHEN pupil_id = 575 THEN 668 ELSE pupil_id END AS pupil_id,
           guardian_id, run_id,
           CASE WHEN school_year = '2024-2025' AND class_id = 11 THEN 25
                WHEN school_year = '2024-2025' AND class_id = 9 THEN 24
                WHEN school_year = '2024-2025' AND class_id = 23 THEN 26
                ELSE class_id END AS class_id,
           CASE WHEN meal_plan_id = 0 THEN 2 ELSE meal_plan_id END AS meal_plan_id,
           TRY_CAST(amount_due AS DECIMAL(18,2)) AS total
    FROM pupil_invoice_export
),
f AS (
    SELECT DISTINCT pi.school_year, pi.pupil_id, pi.guardian_id, pi.run_id, pi.class_id, pi.meal_plan_id, pi.total,
           fam.invoice_date
    FROM pi JOIN fam ON pi.school_year = fam.school_year AND pi.guardian_id = fam.guardian_id AND pi.run_id = fam.run_id
    WHERE pi.pupil_id <> 0 AND fam.invoice_date IS NOT NULL
),
revm AS (SELECT year(invoice_date) AS y, month(invoice_date) AS m, SUM(total) AS v FROM f GROUP BY 1, 2),
spine AS (
    SELECT y.year, m.month FROM (SELECT unnest(range(min(y), max(y) + 1)) AS year FROM revm) y,
         (SELECT unnest(range(1, 13)) AS month) m
), full_m AS (
    SELECT spine.year, spine.month, s.v FROM spine LEFT JOIN revm s ON s.y = spine.year AND s.m = spine.month
), w AS (
    SELECT a.year, a.month, a.v, SUM(a.v) OVER (PARTITION BY a.year ORDER BY a.month ROWS UNBOUNDED PRECEDING) AS ytd, b.v AS py
    FROM full_m a LEFT JOIN full_m b ON b.year = a.year - 1 AND b.month = a.month
)
SELECT year, month, v::DECIMAL(28,2) AS revenue, ytd::DECIMAL(28,2) AS revenue_ytd, py::DECIMAL(28,2) AS revenue_py,
       (CASE WHEN v IS NULL AND py IS NULL THEN NULL ELSE coalesce(v, 0) - coalesce(py, 0) END)::DECIMAL(28,2) AS revenue_yoy,
       CASE WHEN py IS NULL OR py = 0 THEN NULL
            ELSE (CASE WHEN v IS NULL AND py IS NULL THEN NULL ELSE coalesce(v, 0) - coalesce(py, 0) END)::DOUBLE / py::DOUBLE
       END AS revenue_yoy_pct
FROM w
