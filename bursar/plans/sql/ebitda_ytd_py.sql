-- Monthly EBITDA with year-to-date, prior year, change, percentage and last year margin.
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
pay AS (
    SELECT file_name, TRY_CAST(trim(personnel_id) AS BIGINT) AS personnel_id, personnel_key, last_name, first_name, period,
           CASE WHEN regexp_full_match(lpad(pay_date, 8, '0'), '[0-9]{8}')
                THEN try_strptime(lpad(pay_date, 8, '0'), '%Y%m%d')::DATE END AS pay_date,
           CASE WHEN amount IS NULL OR regexp_replace(amount, '[ \x{00A0}\x{202F}]', '', 'g') = '' THEN 0::DECIMAL(18,2)
                ELSE TRY_CAST(replace(regexp_replace(amount, '[ \x{00A0}\x{202F}]', '', 'g'), ',', '.') AS DECIMAL(18,2))
           END AS amount,
           trim(currency) AS currency, profession_type_id, establishment_id, class_id, level_id
    FROM payroll_drop
),
periods AS (SELECT DISTINCT period FROM pay WHERE period IS NOT NULL),
names AS (SELECT DISTINCT file_name FROM pay),
pf AS (
    SELECT p.period, count(DISTINCT n.file_name) AS file_count, min(n.file_name) AS file_name
    FROM periods p LEFT JOIN names n ON lower('payroll_' || p.period || '.csv') = lower(n.file_name)
    GROUP BY p.period
), prow AS (
    SELECT DISTINCT pf.period AS load_period, pay.file_name, personnel_id, personnel_key, last_name, first_name,
           pay.period, pay_date, profession_type_id, establishment_id, class_id, amount, currency, level_id
    FROM pay JOIN pf ON pay.file_name = pf.file_name AND pf.file_count = 1
), pgood AS (
    SELECT * FROM prow
    QUALIFY count(*) OVER (PARTITION BY load_period, personnel_id, personnel_key, last_name, first_name, period, pay_date, profession_type_id, establishment_id, coalesce(class_id, 0)) = 1
), pranked AS (
    SELECT *, first_value(class_id) OVER (PARTITION BY personnel_id, personnel_key, last_name, first_name, period, pay_date, profession_type_id, establishment_id, coalesce(class_id, 0) ORDER BY load_period) AS first_class
    FROM pgood
    QUALIFY row_number() OVER (PARTITION BY personnel_id, personnel_key, last_name, first_name, period, pay_date, profession_type_id, establishment_id, coalesce(class_id, 0) ORDER BY load_period DESC) = 1
), payroll AS (
    SELECT sha256(concat_ws('|', coalesce(personnel_id::VARCHAR, '∅'), coalesce(personnel_key, '∅'),
                  coalesce(last_name, '∅'), coalesce(first_name, '∅'), coalesce(period, '∅'),
                  coalesce(pay_date::VARCHAR, '∅'), coalesce(profession_type_id::VARCHAR, '∅'),
                  coalesce(establishment_id::VARCHAR, '∅'), coalesce(first_class, 0)::VARCHAR)) AS pay_id,
           personnel_id, personnel_key, last_name, first_name, period, pay_date, amount, currency, profession_type_id,
           establishment_id, first_class AS class_id, level_id
    FROM pranked
),
rev AS (
    SELECT year(invoice_date) AS y, month(invoice_date) AS m, SUM(total) AS r FROM f GROUP BY 1, 2
), pm AS (
    SELECT year(pay_date) AS y, month(pay_date) AS m, SUM(amount) AS tp,
           SUM(CASE WHEN profession_type_id = 1 THEN amount END) AS tc,
           SUM(CASE WHEN profession_type_id IS DISTINCT FROM 1 THEN amount END) AS nt
    FROM payroll WHERE pay_date IS NOT NULL GROUP BY 1, 2
), j AS (
    SELECT coalesce(rev.y, pm.y) AS year, coalesce(rev.m, pm.m) AS month, r, tp, tc, nt,
           CASE WHEN tc IS NULL AND nt IS NULL THEN NULL ELSE coalesce(tc, 0) + coalesce(nt, 0) END AS costs
    FROM rev FULL JOIN pm ON rev.y = pm.y AND rev.m = pm.m
), profit AS (
    SELECT year, month, r, tp, tc, nt, costs,
           CASE WHEN r IS NULL AND costs IS NULL THEN NULL ELSE coalesce(r, 0) - coalesce(costs, 0) END AS ebitdar
    FROM j
), profit2 AS (
    SELECT *, CASE WHEN r IS NULL OR r = 0 THEN NULL ELSE ebitdar::DOUBLE / r::DOUBLE END AS margin,
           coalesce(ebitdar, 0) - 300000 AS ebitda
    FROM profit
)
SELECT a.year, a.month, a.ebitda::DECIMAL(28,2) AS ebitda,
       (coalesce(SUM(a.ebitdar) OVER (PARTITION BY a.year ORDER BY a.month ROWS UNBOUNDED PRECEDING), 0) - 300000)::DECIMAL(28,2) AS ebitda_ytd,
       (coalesce(b.ebitdar, 0) - 300000)::DECIMAL(28,2) AS ebitda_py,
       (a.ebitda - (coalesce(b.ebitdar, 0) - 300000))::DECIMAL(28,2) AS ebitda_yoy,
       CASE WHEN coalesce(b.ebitdar, 0) - 300000 = 0 THEN NULL
            ELSE (a.ebitda - (coalesce(b.ebitdar, 0) - 300000))::DOUBLE / (coalesce(b.ebitdar, 0) - 300000)::DOUBLE END AS ebitda_yoy_pct,
       b.margin AS ebitdar_margin_ly
FROM profit2 a LEFT JOIN profit2 b ON b.year = a.year - 1 AND b.month = a.month
