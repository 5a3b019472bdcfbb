-- Distinct invoice line codes plus the late-fee and trip codes of the ledger.
SELECT line_code AS code FROM invoice_line_export
UNION
SELECT account_code FROM ledger_export WHERE account_code IN ('FRAISRETARD', 'VOYAGES')
