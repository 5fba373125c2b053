-- The chart of accounts as delivered.
SELECT account_code, account_name, account_category, account_type FROM account_chart
