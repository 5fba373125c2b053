-- needs: export_once
-- Tax IDs (blank included) on at least 1% of all lines, with exact line counts.
WITH per AS (
    SELECT regexp_replace(upper(regexp_replace(coalesce(nip, ''), '[^A-Za-z0-9]', '', 'g')), '^PL', '') AS tax_id,
        count(*) AS approx_lines
    FROM export_once GROUP BY 1
)
SELECT * FROM per WHERE approx_lines >= 0.01 * (SELECT sum(approx_lines) FROM per)
