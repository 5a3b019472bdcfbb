-- Head-count target and maximum per class and school year.
WITH raw_classes AS (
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
targets AS (
    SELECT DISTINCT school_year || '-' || class_id AS class_key, class_id,
           CASE WHEN class = 'AE' THEN NULL WHEN class = '3EME' THEN 10 ELSE 20 END AS target_count,
           CASE WHEN class = 'AE' THEN NULL ELSE 22 END AS maximum_count,
           school_year
    FROM cls
    WHERE school_year || '-' || class_id NOT IN ('2024-2025-9', '2024-2025-11')
    QUALIFY row_number() OVER (PARTITION BY school_year || '-' || class_id
                               ORDER BY target_count DESC NULLS LAST, maximum_count DESC NULLS LAST) = 1
)
SELECT class_key, class_id, target_count, maximum_count, school_year FROM targets
