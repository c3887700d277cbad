-- uses: rated_entries
SELECT season, role, count(*) AS entries, avg(e) AS bias, avg(abs(e)) AS mae, avg(e * e) AS mse,
       sqrt(avg(e * e)) AS rmse, count(*) FILTER (e >= 0) AS undervalued
FROM (SELECT *, ln(predicted_value) - ln(market_value) AS e FROM rated_entries WHERE market_value > 0)
GROUP BY ALL
