-- uses: backtest_results
SELECT transfer_year, count(DISTINCT transfer_id) AS signings,
       count(*) FILTER (starter_id IS NULL) AS without_starters,
       count(*) FILTER (relevant AND pred_relevant) AS tp, count(*) FILTER (relevant AND NOT pred_relevant) AS fn,
       count(*) FILTER (NOT relevant AND pred_relevant) AS fp,
       count(*) FILTER (NOT relevant AND NOT pred_relevant) AS tn, max(scraped_at) AS last_scraped
FROM backtest_results GROUP BY ALL
