-- needs: raw_ledger
-- Every posting per account in order, with the running balance.
WITH p AS (
    SELECT debit_account AS account, export_file, line_no, 'debit' AS side,
        CAST(posting_date_raw AS DATE) AS posting_date, document_number, amount_pln_raw AS signed_amount
    FROM raw_ledger WHERE amount_pln_raw IS NOT NULL AND posting_date_raw IS NOT NULL AND debit_account <> ''
    UNION ALL
    SELECT credit_account, export_file, line_no, 'credit', CAST(posting_date_raw AS DATE), document_number,
        -amount_pln_raw
    FROM raw_ledger WHERE amount_pln_raw IS NOT NULL AND posting_date_raw IS NOT NULL AND credit_account <> ''
)
SELECT *, CAST(sum(signed_amount) OVER (PARTITION BY account
    ORDER BY posting_date, document_number, export_file, line_no, side ROWS UNBOUNDED PRECEDING)
    AS DECIMAL(38, 4)) AS running_balance
FROM p
