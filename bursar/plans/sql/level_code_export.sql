SELECT DISTINCT l.level_id, l.level, l.establishment_id
FROM code_lists c
JOIN (VALUES ('MAT', 1, 'MATERNELLE', 1), ('PRIM', 2, 'PRIMAIRE', 2), ('6E 5E 4E 3E', 3, 'COLLEGE', 1), ('AE', 4, 'ACTIVITES EXTRASCOLAIRES', 1))
  AS l(code, level_id, level, establishment_id) ON regexp_replace(c.label, '[\x{FEFF}\x00-\x1F\x7F]', '', 'g') = l.code
WHERE c.code_list = 'level'
