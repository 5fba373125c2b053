-- needs: raw_ledger
-- Per late supplementary file: its regular file, lag in days, lines and PLN amount.
WITH files AS (
    SELECT export_file, max(exported_at) AS exported_at FROM ledger_export GROUP BY 1
), late AS (
    SELECT export_file, count(*) AS lines, CAST(sum(amount_pln_raw) AS DECIMAL(30, 4)) AS amount_pln
    FROM raw_ledger WHERE export_file LIKE '%\_2.csv' ESCAPE '\' GROUP BY 1
)
SELECT l.export_file, r.export_file AS regular_file,
    CAST(CAST(f.exported_at AS DATE) - CAST(r.exported_at AS DATE) AS INT) AS lag_days,
    l.lines, l.amount_pln
FROM late l JOIN files f ON f.export_file = l.export_file
LEFT JOIN files r ON r.export_file = regexp_replace(l.export_file, '_2\.csv$', '_1.csv')
