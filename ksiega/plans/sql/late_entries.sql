-- needs: raw_ledger
-- Lines entered 30 days or more after posting.
SELECT export_file, line_no, document_number, CAST(posting_date_raw AS DATE) AS posting_date,
    entered_at_raw AS entered_at,
    CAST(CAST(entered_at_raw AS DATE) - CAST(posting_date_raw AS DATE) AS INT) AS days_late
FROM raw_ledger
WHERE CAST(entered_at_raw AS DATE) - CAST(posting_date_raw AS DATE) >= 30
