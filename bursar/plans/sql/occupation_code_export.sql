WITH codes AS (
  SELECT TRY_CAST(trim(code, ' ') AS INT) AS profession_id, school_year, regexp_replace(label, '[\x{FEFF}\x00-\x1F\x7F]', '', 'g') AS profession
  FROM code_lists WHERE code_list = 'occupation' AND regexp_full_match(trim(code, ' '), '[0-9]+'))
SELECT profession_id, profession FROM codes WHERE profession_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY profession_id ORDER BY school_year DESC, profession DESC NULLS LAST) = 1
