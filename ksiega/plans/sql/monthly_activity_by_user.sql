-- needs: raw_ledger
-- Lines, documents and late lines entered per login and entry month.
SELECT entered_by, strftime(entered_at_raw, '%Y-%m') AS entry_month, count(*) AS line_count,
    count(DISTINCT document_number) AS document_count,
    count(*) FILTER (WHERE CAST(entered_at_raw AS DATE) - CAST(posting_date_raw AS DATE) > 30) AS late_lines
FROM raw_ledger WHERE entered_at_raw IS NOT NULL GROUP BY 1, 2
