-- needs: export_once
-- Normalised tax IDs: kind, NIP checksum, lines and distinct names.
WITH t AS (
    SELECT regexp_replace(upper(regexp_replace(coalesce(nip, ''), '[^A-Za-z0-9]', '', 'g')), '^PL', '') AS tax_id,
        podmiot FROM export_once
), per AS (
    SELECT tax_id, count(*) AS line_count, count(DISTINCT podmiot) AS name_count FROM t GROUP BY tax_id
)
SELECT tax_id,
    CASE WHEN tax_id = '' THEN 'blank' WHEN regexp_full_match(tax_id, '[0-9]{10}') THEN 'pl_nip'
         WHEN regexp_full_match(tax_id, '[A-Z]{2}[0-9]+') THEN 'eu_vat' ELSE 'other' END AS kind,
    CASE WHEN regexp_full_match(tax_id, '[0-9]{10}') THEN
        (6 * substr(tax_id, 1, 1)::INT + 5 * substr(tax_id, 2, 1)::INT + 7 * substr(tax_id, 3, 1)::INT
         + 2 * substr(tax_id, 4, 1)::INT + 3 * substr(tax_id, 5, 1)::INT + 4 * substr(tax_id, 6, 1)::INT
         + 5 * substr(tax_id, 7, 1)::INT + 6 * substr(tax_id, 8, 1)::INT + 7 * substr(tax_id, 9, 1)::INT) % 11
        = substr(tax_id, 10, 1)::INT END AS is_valid,
    line_count, name_count
FROM per
