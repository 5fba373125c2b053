-- needs: export_once
-- NULLs, blanks, distinct values and longest value of each export field.
WITH pairs AS (
    FROM export_once UNPIVOT INCLUDE NULLS (value FOR column_name IN (nr_dok, typ_dok, data_dok,
        data_ks, konto_wn, konto_ma, kwota, waluta, kwota_pln, kurs, opis, podmiot, nip, nr_faktury,
        okres_ks, uzytkownik, data_wpisu))
)
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count,
    count(*) FILTER (WHERE regexp_full_match(value, '\s*')) AS blank_count,
    count(DISTINCT value) AS distinct_count, CAST(coalesce(max(length(value)), 0) AS INT) AS max_length
FROM pairs GROUP BY column_name
