-- ledger_export lines once per (export_file, line_no), the 17 fields as text.
SELECT DISTINCT export_file, line_no, nr_dok, typ_dok, data_dok, data_ks, konto_wn, konto_ma,
    kwota, waluta, kwota_pln, kurs, opis, podmiot, nip, nr_faktury, okres_ks, uzytkownik, data_wpisu
FROM ledger_export
