-- Typed payroll staging rows, one per payroll file row.
WITH pay AS (
    SELECT file_name, TRY_CAST(trim(personnel_id) AS BIGINT) AS personnel_id, personnel_key, last_name, first_name, period,
           CASE WHEN regexp_full_match(lpad(pay_date, 8, '0'), '[0-9]{8}')
                THEN try_strptime(lpad(pay_date, 8, '0'), '%Y%m%d')::DATE END AS pay_date,
           CASE WHEN amount IS NULL OR regexp_replace(amount, '[ \x{00A0}\x{202F}]', '', 'g') = '' THEN 0::DECIMAL(18,2)
                ELSE TRY_CAST(replace(regexp_replace(amount, '[ \x{00A0}\x{202F}]', '', 'g'), ',', '.') AS DECIMAL(18,2))
           END AS amount,
           trim(currency) AS currency, profession_type_id, establishment_id, class_id, level_id
    FROM payroll_drop
)
SELECT file_name, personnel_id, personnel_key, last_name, first_name, period, pay_date,
       strftime(pay_date, '%Y-%m') AS period_key, amount, currency, profession_type_id, establishment_id, class_id, level_id
FROM pay
