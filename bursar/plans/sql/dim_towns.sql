-- Towns numbered by name over the whole list, then restricted to GUADELOUPE.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY town ASC NULLS FIRST, department ASC NULLS FIRST, postcode ASC NULLS FIRST,
                              country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST)::INT AS town_id,
           town, postcode, latitude, longitude, department, country
    FROM town_list
), towns AS (
    SELECT * FROM numbered WHERE department = 'GUADELOUPE'
)
SELECT * FROM towns
