-- uses: daily_summary_backfill
SELECT * FROM daily_summary_backfill WHERE transaction_date = DATE '2026-06-18'
