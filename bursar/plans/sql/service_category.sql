-- Service category and id of every distinct invoice line code.
WITH svc(service_id, service) AS (
    VALUES (1, 'SCOLARITE'), (2, 'CANTINE'), (3, 'ETUDE'), (4, 'GARDERIE'), (5, 'VOYAGE'), (6, 'UNIFORME'),
           (7, 'SORTIE'), (8, 'PSG'), (9, 'FRAIS'), (10, 'CAMBRIDGE'), (11, 'BABY CLUB'), (12, 'OUTDOOR'),
           (13, 'FOURNITURE')
), codes AS (
    SELECT line_code, regexp_replace(regexp_replace(regexp_replace(line_code,
               'BABY_CLUB|EXT_BABYCLUB', 'BABY CLUB', 'g'), 'EXT_OUTDOOR|OUTDOOR', 'OUTDOOR', 'g'),
               'FOURNITURES', 'FOURNITURE', 'g') AS rw
    FROM (SELECT DISTINCT line_code FROM invoice_line_export)
), cat AS (
    SELECT line_code,
           CASE WHEN rw IN ('CM2_TRIP', 'CM2TRIP', 'VOYAGE_LING_FLL', 'VOYAGE_LING_DOMINICA', 'VOYAGE_LING_FTL', 'CM1VL',
                            'VLMFL', 'VLCM2', 'VL_ATL', 'VOYAGES') THEN 'VOYAGE'
                WHEN rw IN ('REPAS_THANKSGIVING') THEN 'CANTINE'
                WHEN rw IN ('JUPES', 'UNIFORME', 'POLO', 'POLOS', 'SHORT', 'T_SHIRT', 'SORCT', 'JUPE') THEN 'UNIFORME'
                WHEN rw IN ('PSG_COMPLET', 'PSG_DEMI_JOURNEE', 'EXT_PSG_COMPLET', 'EXT_PSG_DEMI') THEN 'PSG'
                WHEN rw IN ('ACADEMIC_WEDNESDAY') THEN 'ETUDE'
                WHEN rw IN ('FRAIS_INS', 'FRAIS_REINSC', 'FRAIS_REINSCR', 'FRAISRETARD', 'PENALITE', 'LMS', 'ACCES_ED',
                            'FRAISREJET') THEN 'FRAIS'
                WHEN rw IN ('SORTIES', 'KAYAK', 'CINETHEATRE_MILETOIL') THEN 'SORTIE'
                WHEN rw IN ('CAMBDRIDGEEXAM', 'CAMBRIDGEEXAM') THEN 'CAMBRIDGE'
                ELSE rw END AS service
    FROM codes
), category AS (
    SELECT cat.line_code, cat.service, svc.service_id FROM cat LEFT JOIN svc ON cat.service = svc.service
)
SELECT line_code, service, service_id FROM category
