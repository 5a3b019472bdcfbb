WITH countries AS (
  SELECT TRY_CAST(trim(code, ' ') AS INT) AS country_id, school_year,
         regexp_replace(label, '[\x{FEFF}\x00-\x1F\x7F]', '', 'g') AS country,
         regexp_replace(nationality_name, '[\x{FEFF}\x00-\x1F\x7F]', '', 'g') AS nationality
  FROM code_lists WHERE code_list = 'country' AND regexp_full_match(trim(code, ' '), '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY school_year DESC, country DESC NULLS LAST, nationality DESC NULLS LAST) = 1),
staff AS (
  SELECT staff_id, CASE WHEN regexp_full_match(trim(nationality_code, ' '), '[0-9]+') THEN TRY_CAST(trim(nationality_code, ' ') AS INT) END AS country_id
  FROM staff_export
  QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY school_year DESC, country_id DESC NULLS LAST) = 1)
SELECT staff_id, country_id, country, nationality FROM staff LEFT JOIN countries USING (country_id)
