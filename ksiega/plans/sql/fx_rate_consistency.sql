-- needs: raw_ledger
-- Foreign lines whose PLN amount differs from amount x rate by more than 0.05.
SELECT export_file, line_no, currency, amount_original_raw AS amount_original,
    exchange_rate_raw AS exchange_rate, amount_pln_raw AS amount_pln,
    CAST(amount_pln_raw - CAST(amount_original_raw * exchange_rate_raw AS DECIMAL(38, 10)) AS DECIMAL(38, 10)) AS gap
FROM raw_ledger
WHERE currency <> 'PLN' AND amount_original_raw IS NOT NULL AND amount_pln_raw IS NOT NULL
  AND exchange_rate_raw IS NOT NULL
  AND abs(amount_pln_raw - CAST(amount_original_raw * exchange_rate_raw AS DECIMAL(38, 10))) > 0.05
