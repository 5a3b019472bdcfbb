-- Student invoice revenue per establishment of the class, over all dates.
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
)
SELECT dim.establishment_id, CAST(SUM(f.total) AS DECIMAL(28,2)) AS revenue
FROM f JOIN dim ON f.class_id = dim.class_id
GROUP BY dim.establishment_id
