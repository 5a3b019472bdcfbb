-- Type-1 upsert of parents with one more school year per load.
WITH s1 AS (SELECT guardian_id, last_name, first_name, last_name || ' ' || first_name AS full_name
    FROM guardian_export WHERE school_year IN ('2023-2024')
    QUALIFY row_number() OVER (PARTITION BY guardian_id ORDER BY school_year DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST) = 1),
s2 AS (SELECT guardian_id, last_name, first_name, last_name || ' ' || first_name AS full_name
    FROM guardian_export WHERE school_year IN ('2023-2024', '2024-2025')
    QUALIFY row_number() OVER (PARTITION BY guardian_id ORDER BY school_year DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST) = 1),
s3 AS (SELECT guardian_id, last_name, first_name, last_name || ' ' || first_name AS full_name
    FROM guardian_export WHERE school_year IN ('2023-2024', '2024-2025', '2025-2026')
    QUALIFY row_number() OVER (PARTITION BY guardian_id ORDER BY school_year DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST) = 1),
loads AS (
    SELECT 1 AS load_no, 0 AS upd, (SELECT count(*) FROM s1) AS ins, (SELECT count(*) FROM s1) AS total
    UNION ALL
    SELECT 2, (SELECT count(*) FROM s2 JOIN s1 USING (guardian_id) WHERE s2.last_name IS DISTINCT FROM s1.last_name
                  OR s2.first_name IS DISTINCT FROM s1.first_name OR s2.full_name IS DISTINCT FROM s1.full_name),
              (SELECT count(*) FROM s2 WHERE guardian_id NOT IN (SELECT guardian_id FROM s1)), (SELECT count(*) FROM s2)
    UNION ALL
    SELECT 3, (SELECT count(*) FROM s3 JOIN s2 USING (guardian_id) WHERE s3.last_name IS DISTINCT FROM s2.last_name
                  OR s3.first_name IS DISTINCT FROM s2.first_name OR s3.full_name IS DISTINCT FROM s2.full_name),
              (SELECT count(*) FROM s3 WHERE guardian_id NOT IN (SELECT guardian_id FROM s2)), (SELECT count(*) FROM s3)
)
SELECT load_no, upd AS rows_updated, ins AS rows_inserted, total AS target_rows FROM loads
