-- needs: raw_ledger
-- Lines whose accounting period is not their posting month.
SELECT export_file, line_no, document_number, CAST(posting_date_raw AS DATE) AS posting_date, accounting_period
FROM raw_ledger
WHERE posting_date_raw IS NOT NULL AND accounting_period <> strftime(posting_date_raw, '%Y-%m')
