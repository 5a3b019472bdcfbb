-- Per silver fact: filtered, candidate, undated, duplicate and output rows.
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
svc(service_id, service) AS (
    VALUES (1, 'SCOLARITE'), (2, 'CANTINE'), (3, 'ETUDE'), (4, 'GARDERIE'), (5, 'VOYAGE'), (6, 'UNIFORME'),
           (7, 'SORTIE'), (8, 'PSG'), (9, 'FRAIS'), (10, 'CAMBRIDGE'), (11, 'BABY CLUB'), (12, 'OUTDOOR'),
           (13, 'FOURNITURE')
), codes AS (
    SELECT line_code, regexp_replace(regexp_replace(regexp_replace(line_code,
               'BABY_CLUB|EXT_BABYCLUB', 'BABY CLUB', 'g'), 'EXT_OUTDOOR|OUTDOOR', 'OUTDOOR', 'g'),
               'FOURNITURES', 'FOURNITURE', 'g') AS rw
    FROM (SELECT DISTINCT line_code FROM invoice_line_export)
), cat AS (
    SELECT line_code,
           CASE WHEN rw IN ('CM2_TRIP', 'CM2TRIP', 'VOYAGE_LING_FLL', 'VOYAGE_LING_DOMINICA', 'VOYAGE_LING_FTL', 'CM1VL',
                            'VLMFL', 'VLCM2', 'VL_ATL', 'VOYAGES') THEN 'VOYAGE'
                WHEN rw IN ('REPAS_THANKSGIVING') THEN 'CANTINE'
                WHEN rw IN ('JUPES', 'UNIFORME', 'POLO', 'POLOS', 'SHORT', 'T_SHIRT', 'SORCT', 'JUPE') THEN 'UNIFORME'
                WHEN rw IN ('PSG_COMPLET', 'PSG_DEMI_JOURNEE', 'EXT_PSG_COMPLET', 'EXT_PSG_DEMI') THEN 'PSG'
                WHEN rw IN ('ACADEMIC_WEDNESDAY') THEN 'ETUDE'
                WHEN rw IN ('FRAIS_INS', 'FRAIS_REINSC', 'FRAIS_REINSCR', 'FRAISRETARD', 'PENALITE', 'LMS', 'ACCES_ED',
                            'FRAISREJET') THEN 'FRAIS'
                WHEN rw IN ('SORTIES', 'KAYAK', 'CINETHEATRE_MILETOIL') THEN 'SORTIE'
                WHEN rw IN ('CAMBDRIDGEEXAM', 'CAMBRIDGEEXAM') THEN 'CAMBRIDGE'
                ELSE rw END AS service
    FROM codes
), category AS (
    SELECT cat.line_code, cat.service, svc.service_id FROM cat LEFT JOIN svc ON cat.service = svc.service
),
lines AS (
    SELECT l.school_year, CASE WHEN l.pupil_id = 575 THEN 668 ELSE l.pupil_id END AS pupil_id, l.guardian_id, l.run_id,
           category.service_id,
           TRY_CAST(l.quantity AS DOUBLE) AS quantity,
           TRY_CAST(l.unit_price AS DECIMAL(18,2)) AS unit_price,
           TRY_CAST(l.auto_discount AS DECIMAL(18,2)) AS discount,
           TRY_CAST(l.amount_due AS DECIMAL(18,2)) AS total
    FROM invoice_line_export l LEFT JOIN category ON l.line_code IS NOT DISTINCT FROM category.line_code
), fsl AS (
    SELECT DISTINCT lines.*, d.invoice_date
    FROM lines JOIN (SELECT DISTINCT school_year, pupil_id, guardian_id, run_id, invoice_date FROM f) d
      ON lines.school_year = d.school_year AND lines.pupil_id = d.pupil_id AND lines.guardian_id = d.guardian_id
     AND lines.run_id = d.run_id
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
),
lraw AS (
    SELECT school_year,
           CASE regexp_replace(account_code, 'TPS', 'MATERNELLE', 'g') WHEN 'MATERNELLE' THEN 1 WHEN 'PRIMAIRE' THEN 2
                WHEN 'COLLEGE' THEN 3 WHEN 'ACTIVITES EXTRASCOLAIRES' THEN 4 END AS level_id,
           school_year || '-' || guardian_id AS guardian_key, guardian_id,
           school_year || '-' || run_id AS run_key, run_id,
           TRY_CAST(TRY_CAST(credit AS DECIMAL(18,2)) - TRY_CAST(debit AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS total,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN try_strptime(invoice_date, '%Y%m%d')::DATE END AS invoice_date
    FROM ledger_export
    WHERE account_code NOT IN ('FRAISRETARD', 'VOYAGES')
), ledger AS (
    SELECT DISTINCT level_id, guardian_key, guardian_id, run_key, run_id, total, invoice_date FROM lraw
    WHERE invoice_date IS NOT NULL
),
br AS (
    SELECT school_year || '-' || run_id AS run_key, run_id, replace(run_type, 'Toutes', 'Calculées') AS run_type,
           TRY_CAST(invoice_count AS INTEGER) AS invoice_count,
           CASE WHEN regexp_full_match(string_split(trim(replace(replace(run_stamp, 'Le', ''), 'à', '')), ' ')[1],
                                       '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(string_split(trim(replace(replace(run_stamp, 'Le', ''), 'à', '')), ' ')[1], '%d/%m/%Y')::DATE
           END AS run_date
    FROM billing_run_export
)
SELECT * FROM (
    SELECT 'family_invoices' AS fact, 0::BIGINT AS filtered_rows, count(*) AS candidate_rows,
           count(*) FILTER (WHERE CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN try_strptime(invoice_date, '%Y%m%d')::DATE END IS NULL) AS undated_rows,
           count(*) - count(*) FILTER (WHERE CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN try_strptime(invoice_date, '%Y%m%d')::DATE END IS NULL)
             - (SELECT count(*) FROM (SELECT DISTINCT school_year, guardian_id, run_id, TRY_CAST(amount_due AS DECIMAL(18,2)),
                       CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN try_strptime(invoice_date, '%Y%m%d')::DATE END AS d FROM family_invoice_export) WHERE d IS NOT NULL) AS duplicate_rows,
           (SELECT count(*) FROM (SELECT DISTINCT school_year, guardian_id, run_id, TRY_CAST(amount_due AS DECIMAL(18,2)),
                   CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN try_strptime(invoice_date, '%Y%m%d')::DATE END AS d FROM family_invoice_export) WHERE d IS NOT NULL) AS output_rows
    FROM family_invoice_export
    UNION ALL
    SELECT 'student_invoices', (SELECT count(*) FROM pi WHERE pupil_id IS NULL OR pupil_id = 0),
           count(*), count(*) FILTER (WHERE d.invoice_date IS NULL),
           count(*) FILTER (WHERE d.invoice_date IS NOT NULL) - (SELECT count(*) FROM f), (SELECT count(*) FROM f)
    FROM pi LEFT JOIN (SELECT * FROM fam WHERE invoice_date IS NOT NULL) d
      ON pi.school_year = d.school_year AND pi.guardian_id = d.guardian_id AND pi.run_id = d.run_id
    WHERE pi.pupil_id <> 0
    UNION ALL
    SELECT 'service_lines', 0, count(*), count(*) FILTER (WHERE d.invoice_date IS NULL),
           count(*) FILTER (WHERE d.invoice_date IS NOT NULL) - (SELECT count(*) FROM fsl), (SELECT count(*) FROM fsl)
    FROM lines LEFT JOIN (SELECT DISTINCT school_year, pupil_id, guardian_id, run_id, invoice_date FROM f) d
      ON lines.school_year = d.school_year AND lines.pupil_id = d.pupil_id AND lines.guardian_id = d.guardian_id
     AND lines.run_id = d.run_id
    UNION ALL
    SELECT 'level_ledger', (SELECT count(*) FROM ledger_export WHERE account_code IS NULL OR account_code IN ('FRAISRETARD', 'VOYAGES')),
           count(*), count(*) FILTER (WHERE invoice_date IS NULL),
           count(*) FILTER (WHERE invoice_date IS NOT NULL) - (SELECT count(*) FROM ledger), (SELECT count(*) FROM ledger)
    FROM lraw
    UNION ALL
    SELECT 'billing_runs', 0, count(*), count(*) FILTER (WHERE run_date IS NULL),
           count(*) FILTER (WHERE run_date IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT * FROM br WHERE run_date IS NOT NULL)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM br WHERE run_date IS NOT NULL))
    FROM br
)
