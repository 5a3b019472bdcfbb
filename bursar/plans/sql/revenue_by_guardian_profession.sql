-- Student revenue by school year and the paying guardian profession.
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
graw AS (
    SELECT school_year || '-' || guardian_id AS guardian_key, guardian_id, household_id,
           TRY_CAST(coalesce(occupation_code_1, occupation_code_2, '99') AS INTEGER) AS profession_id,
           TRY_CAST(dependants AS DOUBLE) AS dependants, payment_mode,
           regexp_replace(regexp_replace(regexp_replace(mobile, '[\s-]', '', 'g'), '^\+(590|596|594|33)', '0'), '\?', '', 'g') AS phone,
           personal_email AS email, iban AS account_no,
           CASE WHEN postcode = 'H4V1H2' THEN NULL ELSE postcode END AS postcode
    FROM guardian_export
), gy AS (
    SELECT * FROM graw QUALIFY row_number() OVER (PARTITION BY guardian_key ORDER BY guardian_id DESC NULLS LAST,
        household_id DESC NULLS LAST, profession_id DESC NULLS LAST, dependants DESC NULLS LAST,
        payment_mode DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, account_no DESC NULLS LAST,
        postcode DESC NULLS LAST) = 1
)
SELECT f.school_year, gy.profession_id, SUM(f.total)::DECIMAL(28,2) AS revenue,
       count(DISTINCT f.pupil_id) AS students_count, count(DISTINCT f.guardian_id) AS guardians_count
FROM f LEFT JOIN gy ON gy.guardian_key = f.school_year || '-' || f.guardian_id
GROUP BY 1, 2
