-- One row per guardian from its latest school year, with full name.
SELECT guardian_id, last_name, first_name, last_name || ' ' || first_name AS full_name
FROM guardian_export
QUALIFY row_number() OVER (PARTITION BY guardian_id ORDER BY school_year DESC, last_name DESC NULLS LAST,
                           first_name DESC NULLS LAST) = 1
