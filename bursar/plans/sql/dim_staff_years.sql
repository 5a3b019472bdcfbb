-- Staff per school year with cleaned town, dates, phone, derived e-mail and age on 2026-07-01.
SELECT * FROM (
    SELECT school_year || '-' || staff_id AS staff_key, staff_id,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(town, 'STE ', 'SAINTE ', 'g'), 'ST ', 'SAINT ', 'g'),
                          'JARRY', 'BAIE MAHAULT', 'g'), '-', '', 'g') AS town,
           CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{8}') THEN try_strptime(trim(entry_date), '%Y%m%d')::DATE END AS entry_date, CASE WHEN regexp_full_match(trim(exit_date), '[0-9]{8}') THEN try_strptime(trim(exit_date), '%Y%m%d')::DATE END AS exit_date,
           regexp_replace(regexp_replace(regexp_replace(mobile, '[\s-]', '', 'g'), '^\+(590|596|594|33)', '0'), '\?', '', 'g') AS phone,
           lower(substr(trim(first_name), 1, 1) || '.' || string_split_regex(trim(last_name), '\s+')[1] || '@' || 'school.example') AS email,
           CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END AS birth_date, CASE WHEN CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END IS NOT NULL AND (year(DATE '2026-07-01') - year(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END) - CASE WHEN strftime(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END, '%m%d') > '0701' THEN 1 ELSE 0 END) BETWEEN 0 AND 120 THEN (year(DATE '2026-07-01') - year(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END) - CASE WHEN strftime(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END, '%m%d') > '0701' THEN 1 ELSE 0 END)::INT END AS age
    FROM staff_export
)
QUALIFY row_number() OVER (PARTITION BY staff_key ORDER BY staff_id DESC NULLS LAST, town DESC NULLS LAST,
    entry_date DESC NULLS LAST, exit_date DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST,
    birth_date DESC NULLS LAST, age DESC NULLS LAST) = 1
