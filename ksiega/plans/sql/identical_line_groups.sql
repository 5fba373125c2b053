-- needs: export_once
-- Sets of two or more lines equal in all 17 fields.
SELECT nr_dok, konto_wn, konto_ma, kwota_pln, count(*) AS copies
FROM export_once
GROUP BY nr_dok, typ_dok, data_dok, data_ks, konto_wn, konto_ma, kwota, waluta, kwota_pln, kurs,
    opis, podmiot, nip, nr_faktury, okres_ks, uzytkownik, data_wpisu
HAVING count(*) >= 2
