-- uses: backtest_results
SELECT transfer_year, count(*) AS pairs, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse
FROM (SELECT *, pred_success - 0.85 AS e FROM backtest_results WHERE pos_in = pos_out) GROUP BY ALL
