-- Billing runs with run type, invoice count and the date of the French time stamp.
SELECT DISTINCT * FROM (
    SELECT school_year || '-' || run_id AS run_key, run_id,
           replace(run_type, 'Toutes', 'Calculées') AS run_type,
           TRY_CAST(invoice_count AS INTEGER) AS invoice_count,
           CASE WHEN regexp_full_match(string_split(trim(replace(replace(run_stamp, 'Le', ''), 'à', '')), ' ')[1],
                                       '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(string_split(trim(replace(replace(run_stamp, 'Le', ''), 'à', '')), ' ')[1], '%d/%m/%Y')::DATE
           END AS run_date
    FROM billing_run_export
) WHERE run_date IS NOT NULL
