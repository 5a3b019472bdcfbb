-- Guardian export with control characters deleted from every text cell.
SELECT regexp_replace(school_year, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS school_year, guardian_id, household_id, regexp_replace(last_name, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS last_name, regexp_replace(first_name, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS first_name, regexp_replace(occupation_code_1, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS occupation_code_1, regexp_replace(occupation_code_2, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS occupation_code_2, regexp_replace(payment_mode, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS payment_mode, regexp_replace(dependants, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS dependants, regexp_replace(mobile, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS mobile, regexp_replace(personal_email, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS personal_email, regexp_replace(iban, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS iban, regexp_replace(postcode, '[\x{FEFF}\x{1}-\x{1F}\x{7F}]', '', 'g') AS postcode
FROM guardian_export
