-- needs: raw_ledger
-- One row per document number with lines, types, posting range, totals and faults.
SELECT document_number, count(*) AS line_count, count(DISTINCT document_type) AS type_count,
    min(CAST(posting_date_raw AS DATE)) AS first_posting, max(CAST(posting_date_raw AS DATE)) AS last_posting,
    CAST(sum(amount_pln_raw) AS DECIMAL(30, 4)) AS amount_pln,
    count(*) FILTER (WHERE amount_pln_raw IS NULL) AS unparsed_amounts,
    count(*) FILTER (WHERE (debit_account = '') <> (credit_account = '')) AS one_sided_lines
FROM raw_ledger GROUP BY document_number
