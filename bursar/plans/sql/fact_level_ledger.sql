-- Ledger postings by level, late fees and trips excluded; undated rows and repeats removed.
WITH lraw AS (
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
)
SELECT level_id, guardian_key, guardian_id, run_key, run_id, total, invoice_date FROM ledger
