SELECT 'guardian_household' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR household_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR household_id IS NULL) AND (school_year, household_id) NOT IN (
         SELECT (school_year, household_id) FROM household_export WHERE household_id IS NOT NULL)) AS orphan_rows
FROM guardian_export
UNION ALL
SELECT 'pupil_class' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR class_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR class_id IS NULL) AND (school_year, class_id) NOT IN (
         SELECT (school_year, class_id) FROM class_export WHERE class_id IS NOT NULL)) AS orphan_rows
FROM pupil_export
UNION ALL
SELECT 'family_invoice_guardian' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR guardian_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR guardian_id IS NULL) AND (school_year, guardian_id) NOT IN (
         SELECT (school_year, guardian_id) FROM guardian_export WHERE guardian_id IS NOT NULL)) AS orphan_rows
FROM family_invoice_export
UNION ALL
SELECT 'family_invoice_run' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR run_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR run_id IS NULL) AND (school_year, run_id) NOT IN (
         SELECT (school_year, run_id) FROM billing_run_export WHERE run_id IS NOT NULL)) AS orphan_rows
FROM family_invoice_export
UNION ALL
SELECT 'pupil_invoice_pupil' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR nullif(pupil_id, 0) IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR nullif(pupil_id, 0) IS NULL) AND (school_year, nullif(pupil_id, 0)) NOT IN (
         SELECT (school_year, pupil_id) FROM pupil_export WHERE pupil_id IS NOT NULL)) AS orphan_rows
FROM pupil_invoice_export
UNION ALL
SELECT 'pupil_invoice_family_invoice' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR guardian_id IS NULL OR run_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR guardian_id IS NULL OR run_id IS NULL) AND (school_year, guardian_id, run_id) NOT IN (
         SELECT (school_year, guardian_id, run_id) FROM family_invoice_export WHERE guardian_id IS NOT NULL AND run_id IS NOT NULL)) AS orphan_rows
FROM pupil_invoice_export
UNION ALL
SELECT 'ledger_family_invoice' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR guardian_id IS NULL OR run_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR guardian_id IS NULL OR run_id IS NULL) AND (school_year, guardian_id, run_id) NOT IN (
         SELECT (school_year, guardian_id, run_id) FROM family_invoice_export WHERE guardian_id IS NOT NULL AND run_id IS NOT NULL)) AS orphan_rows
FROM ledger_export
UNION ALL
SELECT 'invoice_line_pupil_invoice' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR pupil_id IS NULL OR guardian_id IS NULL OR run_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR pupil_id IS NULL OR guardian_id IS NULL OR run_id IS NULL) AND (school_year, pupil_id, guardian_id, run_id) NOT IN (
         SELECT (school_year, pupil_id, guardian_id, run_id) FROM pupil_invoice_export WHERE pupil_id IS NOT NULL AND guardian_id IS NOT NULL AND run_id IS NOT NULL)) AS orphan_rows
FROM invoice_line_export
UNION ALL
SELECT 'form_teacher_staff' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR staff_id IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR staff_id IS NULL) AND (school_year, staff_id) NOT IN (
         SELECT (school_year, staff_id) FROM staff_export WHERE staff_id IS NOT NULL)) AS orphan_rows
FROM form_teacher_export
UNION ALL
SELECT 'guardian_occupation' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR trim(occupation_code_1, ' ') IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR trim(occupation_code_1, ' ') IS NULL) AND (school_year, trim(occupation_code_1, ' ')) NOT IN (
         SELECT (school_year, trim(code, ' ')) FROM (FROM code_lists WHERE code_list = 'occupation') WHERE trim(code, ' ') IS NOT NULL)) AS orphan_rows
FROM guardian_export
UNION ALL
SELECT 'pupil_country' AS link, count(*) AS source_rows, count(*) FILTER (school_year IS NULL OR trim(nationality_code, ' ') IS NULL) AS null_rows,
       count(*) FILTER (NOT (school_year IS NULL OR trim(nationality_code, ' ') IS NULL) AND (school_year, trim(nationality_code, ' ')) NOT IN (
         SELECT (school_year, trim(code, ' ')) FROM (FROM code_lists WHERE code_list = 'country') WHERE trim(code, ' ') IS NOT NULL)) AS orphan_rows
FROM pupil_export
