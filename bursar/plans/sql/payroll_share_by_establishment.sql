-- Payroll as a share of tuition per calendar year and establishment.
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
raw_classes AS (
    SELECT school_year, class_id, class_label, grade FROM class_export
    UNION ALL
    SELECT * FROM (VALUES ('2024-2025', 24, '5ème - Gamma', '5EME'), ('2024-2025', 25, '5ème - Kappa', '5EME'),
                          ('2024-2025', 26, '6ème', '6EME')) t(school_year, class_id, class_label, grade)
), graded AS (
    SELECT school_year, class_id, g,
           CASE WHEN g IN ('TP', 'PS', 'MS', 'GS') THEN 1 WHEN g IN ('CP', 'CE1', 'CE2', 'CM1', 'CM2') THEN 2
                WHEN g IN ('6EME', '5EME', '4EME', '3EME') THEN 3 ELSE 4 END AS level_id,
           coalesce(string_split(class_label, '-')[2], g) AS piece
    FROM (SELECT *, replace(grade, '6ÈME', '6EME') AS g FROM raw_classes)
), cls AS (
    SELECT school_year, class_id::INT AS class_id,
           CASE WHEN class_id = 20 THEN 'AE' ELSE g END AS class,
           CASE WHEN class_id = 20 THEN 'Activités ExtraScolaires'
                WHEN piece IN ('6EME', '5EME', '4EME', '3EME') THEN lower(piece) ELSE piece END AS class_label,
           level_id,
           CASE WHEN class_id = 20 THEN 1 WHEN level_id IN (1, 3) THEN 1 ELSE 2 END AS establishment_id
    FROM graded
), dim AS (
    SELECT class_id, class, class_label, level_id, establishment_id FROM cls
    QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY school_year DESC, class_label DESC NULLS LAST,
                               class DESC NULLS LAST, level_id DESC, establishment_id DESC) = 1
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
)
SELECT coalesce(t.year, p.year) AS year, coalesce(t.est, p.est) AS establishment_id,
       t.v::DECIMAL(28,2) AS tuition_revenue, p.v::DECIMAL(28,2) AS total_payroll,
       CASE WHEN t.v IS NULL OR t.v = 0 THEN NULL ELSE p.v::DOUBLE / t.v::DOUBLE END AS payroll_share
FROM (SELECT year(f.invoice_date) AS year, dim.establishment_id AS est, SUM(f.total) AS v
      FROM f LEFT JOIN dim ON f.class_id = dim.class_id GROUP BY 1, 2) t
FULL JOIN (SELECT year(payroll.pay_date) AS year, dim.establishment_id AS est, SUM(payroll.amount) AS v
      FROM payroll LEFT JOIN dim ON payroll.class_id = dim.class_id GROUP BY 1, 2) p
  ON t.year IS NOT DISTINCT FROM p.year AND t.est IS NOT DISTINCT FROM p.est
