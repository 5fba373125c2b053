-- needs: raw_ledger
-- One row per non-blank tax ID: most used tidy name, posting span, lines, documents.
WITH t AS (
    SELECT regexp_replace(upper(regexp_replace(counterparty_nip, '[^A-Za-z0-9]', '', 'g')), '^PL', '') AS tax_id,
        trim(regexp_replace(counterparty_name, '\s+', ' ', 'g')) AS name,
        CAST(posting_date_raw AS DATE) AS posting_date, document_number
    FROM raw_ledger
), named AS (
    SELECT tax_id, name, count(*) AS n FROM t WHERE tax_id <> '' AND name <> '' GROUP BY ALL
), best AS (
    SELECT tax_id, name FROM named QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY n DESC, name) = 1
)
SELECT t.tax_id,
    CASE WHEN regexp_full_match(t.tax_id, '[0-9]{10}') THEN 'pl_nip'
         WHEN regexp_full_match(t.tax_id, '[A-Z]{2}[0-9]+') THEN 'eu_vat' ELSE 'other' END AS kind,
    any_value(b.name) AS name, min(posting_date) AS first_posting, max(posting_date) AS last_posting,
    count(*) AS line_count, count(DISTINCT document_number) AS document_count
FROM t LEFT JOIN best b USING (tax_id) WHERE t.tax_id <> '' GROUP BY t.tax_id
