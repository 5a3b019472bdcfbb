-- Bank of every guardian-year account number: by the bank code at its place in the number, else AUTRES.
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
SELECT guardian_key, guardian_id, account_no,
       CASE regexp_extract(upper(regexp_replace(account_no, '\s', '', 'g')), '^FR[0-9]{2}([0-9]{5})', 1)
        WHEN '10107' THEN 'BANQUE POPULAIRE'
        WHEN '10278' THEN 'CREDIT MUTUEL'
        WHEN '17515' THEN 'CAISSE D''EPARGNE'
        WHEN '20041' THEN 'BANQUE POSTALE'
        WHEN '30002' THEN 'LCL'
        WHEN '30003' THEN 'SOCIETE GENERALE'
        WHEN '30004' THEN 'BNP'
        WHEN '30006' THEN 'CREDIT AGRICOLE'
        WHEN '30066' THEN 'CIC'
        WHEN '40618' THEN 'BOURSORAMA'
        ELSE 'AUTRES' END AS bank
FROM gy
