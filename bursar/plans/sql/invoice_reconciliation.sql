WITH amounts AS (
  SELECT school_year, guardian_id, run_id, 'family' AS kind, TRY_CAST(amount_due AS DECIMAL(18,2)) AS amount FROM (SELECT DISTINCT * FROM family_invoice_export)
  UNION ALL
  SELECT school_year, guardian_id, run_id, 'pupil', TRY_CAST(amount_due AS DECIMAL(18,2)) FROM (SELECT DISTINCT * FROM pupil_invoice_export)
  UNION ALL
  SELECT school_year, guardian_id, run_id, 'line', TRY_CAST(amount_due AS DECIMAL(18,2)) FROM (SELECT DISTINCT * FROM invoice_line_export)),
sums AS (
  SELECT school_year, guardian_id, run_id, sum(amount) FILTER (kind = 'family') AS family_total,
         sum(amount) FILTER (kind = 'pupil') AS pupil_total, sum(amount) FILTER (kind = 'line') AS line_total
  FROM amounts GROUP BY ALL)
SELECT *, family_total - pupil_total AS family_gap, pupil_total - line_total AS line_gap,
       coalesce(family_total = pupil_total AND pupil_total = line_total, false) AS balanced
FROM sums
