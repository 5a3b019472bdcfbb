-- School years 2021-2022 to 2029-2030 with labels.
SELECT y::VARCHAR || '-' || (y + 1)::VARCHAR AS school_year, 'SCHOOL YEAR ' || y::VARCHAR || '-' || (y + 1)::VARCHAR AS school_year_label
FROM range(2021, 2030) t(y)
