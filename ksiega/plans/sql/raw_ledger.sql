-- Raw ledger: one row per (export_file, line_no), fields renamed and parsed day first.
WITH once AS (
    SELECT * FROM ledger_export
    QUALIFY row_number() OVER (PARTITION BY export_file, line_no ORDER BY exported_at) = 1
), txt AS (
    SELECT export_file, line_no,
        coalesce(nr_dok, '') AS document_number, coalesce(typ_dok, '') AS document_type,
        coalesce(data_dok, '') AS dd, coalesce(data_ks, '') AS dk,
        coalesce(konto_wn, '') AS debit_account, coalesce(konto_ma, '') AS credit_account,
        replace(replace(coalesce(kwota, ''), '.', ''), ',', '.') AS a_orig,
        coalesce(waluta, '') AS currency,
        replace(replace(coalesce(kwota_pln, ''), '.', ''), ',', '.') AS a_pln,
        replace(replace(coalesce(kurs, ''), '.', ''), ',', '.') AS a_rate,
        coalesce(opis, '') AS description, coalesce(podmiot, '') AS counterparty_name,
        coalesce(nip, '') AS nip_txt, coalesce(nr_faktury, '') AS invoice_number,
        coalesce(okres_ks, '') AS accounting_period, coalesce(uzytkownik, '') AS entered_by,
        coalesce(data_wpisu, '') AS dw
    FROM once
), parts AS (
    SELECT *,
        regexp_extract(dd, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2}))?$', ['d', 'm', 'y', 'h', 'mi']) AS dd_dot,
        regexp_extract(dd, '^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{2}))?$', ['y', 'm', 'd', 'h', 'mi']) AS dd_iso,
        regexp_extract(dk, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2}))?$', ['d', 'm', 'y', 'h', 'mi']) AS dk_dot,
        regexp_extract(dk, '^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{2}))?$', ['y', 'm', 'd', 'h', 'mi']) AS dk_iso,
        regexp_extract(dw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2}))?$', ['d', 'm', 'y', 'h', 'mi']) AS dw_dot,
        regexp_extract(dw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{2}))?$', ['y', 'm', 'd', 'h', 'mi']) AS dw_iso
    FROM txt
), ts AS (
    SELECT *,
        list_transform([dd_dot, dd_iso, dk_dot, dk_iso, dw_dot, dw_iso], lambda p:
            CASE WHEN p.y <> '' AND coalesce(try_cast(nullif(p.h, '') AS INT), 0) < 24
                          AND coalesce(try_cast(nullif(p.mi, '') AS INT), 0) < 60
                 THEN try(make_timestamp(p.y::BIGINT, p.m::BIGINT, p.d::BIGINT,
                          coalesce(try_cast(nullif(p.h, '') AS BIGINT), 0),
                          coalesce(try_cast(nullif(p.mi, '') AS BIGINT), 0), 0)) END) AS t
    FROM parts
)
SELECT export_file, line_no, document_number, document_type,
    coalesce(t[1], t[2]) AS document_date_raw,
    coalesce(t[3], t[4]) AS posting_date_raw,
    debit_account, credit_account,
    CASE WHEN regexp_matches(a_orig, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
         THEN try_cast(try_cast(a_orig AS DECIMAL(38, 4)) AS DECIMAL(20, 4)) END AS amount_original_raw,
    currency,
    CASE WHEN regexp_matches(a_pln, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
         THEN try_cast(try_cast(a_pln AS DECIMAL(38, 4)) AS DECIMAL(20, 4)) END AS amount_pln_raw,
    CASE WHEN regexp_matches(a_rate, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
         THEN try_cast(try_cast(a_rate AS DECIMAL(38, 6)) AS DECIMAL(18, 6)) END AS exchange_rate_raw,
    description, counterparty_name,
    regexp_replace(nip_txt, '[^\p{L}\p{N}_\s]', '', 'g') AS counterparty_nip,
    invoice_number, accounting_period, entered_by,
    coalesce(t[5], t[6]) AS entered_at_raw
FROM ts
