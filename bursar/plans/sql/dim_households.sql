-- Households with the cleaned town label and its town id (33 when unknown).
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY town ASC NULLS FIRST, department ASC NULLS FIRST, postcode ASC NULLS FIRST,
                              country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST)::INT AS town_id,
           town, postcode, latitude, longitude, department, country
    FROM town_list
), towns AS (
    SELECT * FROM numbered WHERE department = 'GUADELOUPE'
),
hclean AS (
    SELECT school_year, household_id,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(town,
               'STE ', 'SAINTE ', 'g'), 'ST ', 'SAINT ', 'g'), 'Baie-Mahault', 'BAIE MAHAULT', 'g'),
               'BAIE-', 'BAIE MAHAULT', 'g'), 'BAIE MAHAULTMAHAULT', 'BAIE MAHAULT', 'g'), '-', ' ', 'g') AS t
    FROM household_export
), hlabel AS (
    SELECT school_year, household_id,
           upper(CASE WHEN t IS NULL THEN NULL
                      WHEN t IN (SELECT town FROM towns WHERE town IS NOT NULL) OR t = 'HORS GUADELOUPE' THEN t
                      ELSE 'HORS GUADELOUPE' END) AS town
    FROM hclean
), hid AS (
    SELECT hlabel.*, coalesce(ids.town_id, 33)::INT AS town_id
    FROM hlabel LEFT JOIN (SELECT town, min(town_id) AS town_id FROM towns GROUP BY town) ids ON hlabel.town = ids.town
    WHERE hlabel.town IS NOT NULL
), households AS (
    SELECT household_id, town, town_id FROM hid
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY school_year DESC, town DESC, town_id DESC) = 1
)
SELECT * FROM households
