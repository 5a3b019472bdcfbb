-- One row per pupil after the id remap, from its latest school year, with age on 2026-07-01.
SELECT pupil_id, last_name, first_name, sex, birth_date, age, nationality_code, national_id, full_name FROM (
    SELECT school_year, CASE WHEN pupil_id = 575 THEN 668 ELSE pupil_id END AS pupil_id, last_name, first_name, sex,
           CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END AS birth_date, CASE WHEN CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END IS NOT NULL AND (year(DATE '2026-07-01') - year(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END) - CASE WHEN strftime(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END, '%m%d') > '0701' THEN 1 ELSE 0 END) BETWEEN 0 AND 120 THEN (year(DATE '2026-07-01') - year(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END) - CASE WHEN strftime(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d')::DATE END, '%m%d') > '0701' THEN 1 ELSE 0 END)::INT END AS age,
           nationality_code, national_id, last_name || ' ' || first_name AS full_name
    FROM pupil_export
)
QUALIFY row_number() OVER (PARTITION BY pupil_id ORDER BY school_year DESC, last_name DESC NULLS LAST,
    first_name DESC NULLS LAST, sex DESC NULLS LAST, birth_date DESC NULLS LAST, age DESC NULLS LAST,
    nationality_code DESC NULLS LAST, national_id DESC NULLS LAST, full_name DESC NULLS LAST) = 1
