-- needs: raw_ledger
-- Per export file: rows received, lines loaded, staged, dropped and NULL posting dates.
WITH received AS (SELECT export_file, count(*) AS rows_received FROM ledger_export GROUP BY 1)
SELECT r.export_file, r.rows_received, count(*) AS lines_loaded,
    count(*) FILTER (WHERE amount_pln_raw IS NOT NULL) AS lines_staged,
    count(*) FILTER (WHERE amount_pln_raw IS NULL) AS lines_dropped,
    count(*) FILTER (WHERE posting_date_raw IS NULL) AS null_posting_dates
FROM received r JOIN raw_ledger l USING (export_file) GROUP BY r.export_file, r.rows_received
