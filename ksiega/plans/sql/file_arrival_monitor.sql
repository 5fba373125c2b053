-- Per export file: first export time, distinct lines, copies, month end and days after it.
WITH per AS (
    SELECT export_file, min(exported_at) AS first_exported_at, count(DISTINCT line_no) AS lines,
        count(*) AS rows FROM ledger_export GROUP BY export_file
)
SELECT export_file, first_exported_at, lines, CAST(rows // lines AS BIGINT) AS copies,
    last_day(try_strptime(regexp_extract(export_file, '_(\d{6})_', 1) || '01', '%Y%m%d')::DATE) AS month_end,
    CAST(CAST(first_exported_at AS DATE)
        - last_day(try_strptime(regexp_extract(export_file, '_(\d{6})_', 1) || '01', '%Y%m%d')::DATE) AS INT) AS days_after_month
FROM per
