-- needs: raw_ledger
-- Raw lines with every rule they break, in a fixed order.
WITH r AS (
    SELECT export_file, line_no, document_number, list_filter([
        CASE WHEN amount_pln_raw IS NULL THEN 'amount_pln_unparsed' END,
        CASE WHEN posting_date_raw IS NULL THEN 'posting_date_unparsed' END,
        CASE WHEN document_date_raw IS NULL THEN 'document_date_unparsed' END,
        CASE WHEN entered_at_raw IS NULL THEN 'entered_at_unparsed' END,
        CASE WHEN document_type NOT IN ('FV', 'FS', 'WB', 'PK', 'NK') THEN 'unknown_document_type' END,
        CASE WHEN currency NOT IN ('PLN', 'EUR', 'USD', 'GBP', 'CHF') THEN 'unknown_currency' END,
        CASE WHEN (debit_account = '') <> (credit_account = '') THEN 'one_sided' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM raw_ledger
)
SELECT * FROM r WHERE len(reasons) > 0
