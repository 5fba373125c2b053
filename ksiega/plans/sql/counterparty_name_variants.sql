-- needs: export_once
-- Tax IDs written with two or more distinct names.
WITH pairs AS (
    SELECT DISTINCT regexp_replace(upper(regexp_replace(coalesce(nip, ''), '[^A-Za-z0-9]', '', 'g')), '^PL', '') AS tax_id,
        podmiot AS name
    FROM export_once WHERE podmiot IS NOT NULL AND trim(regexp_replace(podmiot, '\s+', ' ', 'g')) <> ''
)
SELECT tax_id, count(*) AS variant_count,
    count(DISTINCT lower(trim(regexp_replace(name, '\s+', ' ', 'g')))) AS folded_count,
    list_sort(list(name)) AS variants
FROM pairs WHERE tax_id <> '' GROUP BY tax_id HAVING count(*) >= 2
