-- Export files whose rows repeat: copies = rows / distinct line numbers.
SELECT export_file, CAST(count(*) // count(DISTINCT line_no) AS BIGINT) AS copies,
    count(DISTINCT line_no) AS lines
FROM ledger_export GROUP BY export_file
HAVING count(*) // count(DISTINCT line_no) > 1
