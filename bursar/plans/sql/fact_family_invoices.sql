-- Family invoices with the household and profession of that year; undated rows and repeats removed.
WITH graw AS (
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
SELECT DISTINCT * FROM (
    SELECT fi.school_year || '-' || fi.guardian_id AS guardian_key, fi.guardian_id,
           fi.school_year || '-' || fi.run_id AS run_key, fi.run_id,
           gy.household_id, gy.profession_id,
           TRY_CAST(fi.amount_due AS DECIMAL(18,2)) AS total,
           CASE WHEN regexp_full_match(fi.invoice_date, '[0-9]{8}') THEN try_strptime(fi.invoice_date, '%Y%m%d')::DATE END AS invoice_date
    FROM family_invoice_export fi LEFT JOIN gy ON gy.guardian_key = fi.school_year || '-' || fi.guardian_id
) WHERE invoice_date IS NOT NULL
