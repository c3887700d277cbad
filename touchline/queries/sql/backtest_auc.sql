-- uses: backtest_results
SELECT transfer_year, count(*) FILTER (relevant) AS positives, count(*) FILTER (NOT relevant) AS negatives, auc
FROM backtest_results
LEFT JOIN (
    SELECT transfer_year, avg((1 + sign(round(p.pred_success, 6) - round(n.pred_success, 6))) / 2) AS auc
    FROM backtest_results p JOIN backtest_results n USING (transfer_year)
    WHERE p.relevant AND NOT n.relevant GROUP BY ALL
) USING (transfer_year)
WHERE starter_id IS NOT NULL GROUP BY ALL
