-- The 13 service categories.
SELECT * FROM (VALUES (1, 'SCOLARITE'), (2, 'CANTINE'), (3, 'ETUDE'), (4, 'GARDERIE'), (5, 'VOYAGE'),
    (6, 'UNIFORME'), (7, 'SORTIE'), (8, 'PSG'), (9, 'FRAIS'), (10, 'CAMBRIDGE'), (11, 'BABY CLUB'), (12, 'OUTDOOR'),
    (13, 'FOURNITURE')) t(service_id, service)
