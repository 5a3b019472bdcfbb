-- Period picked on 2026-01-10 in mode Previous, its file count and readiness.
SELECT '2025-12' AS period, count(DISTINCT file_name) AS file_count,
       length('2025-12') = 7 AND count(DISTINCT file_name) >= 1 AS ready
FROM payroll_drop WHERE lower(file_name) = lower('Payroll_2025-12.csv')
