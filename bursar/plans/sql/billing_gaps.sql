-- Runs of months in which an enrolled pupil has no invoice, within one school year.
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
d AS (
    SELECT * FROM (
        SELECT school_year, CASE WHEN pupil_id = 575 THEN 668 ELSE pupil_id END AS pupil_id,
               CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{8}') THEN try_strptime(trim(entry_date), '%Y%m%d')::DATE END AS entry_date, CASE WHEN regexp_full_match(trim(exit_date), '[0-9]{8}') THEN try_strptime(trim(exit_date), '%Y%m%d')::DATE END AS exit_date
        FROM pupil_export)
    QUALIFY row_number() OVER (PARTITION BY school_year, pupil_id ORDER BY entry_date DESC NULLS LAST, exit_date DESC NULLS LAST) = 1
),
months AS (
    SELECT d.school_year, d.pupil_id, i, (make_date(left(d.school_year, 4)::INT, 9, 1) + to_months(i::INT))::DATE AS month
    FROM d, range(10) r(i)
    WHERE d.pupil_id IS NOT NULL AND d.school_year IS NOT NULL
      AND (d.entry_date IS NULL OR date_trunc('month', d.entry_date) <= make_date(left(d.school_year, 4)::INT, 9, 1) + to_months(i::INT))
      AND (d.exit_date IS NULL OR d.exit_date >= make_date(left(d.school_year, 4)::INT, 9, 1) + to_months(i::INT))
),
missing AS (
    SELECT *, i - row_number() OVER (PARTITION BY school_year, pupil_id ORDER BY i) AS run FROM months
    WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.pupil_id = months.pupil_id AND date_trunc('month', f.invoice_date) = months.month)
)
SELECT school_year, pupil_id, min(month) AS gap_from, max(month) AS gap_to, count(*)::INT AS gap_months
FROM missing GROUP BY school_year, pupil_id, run
