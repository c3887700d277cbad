-- uses: backtest_results
-- An isotonic fit at a step is the greatest, over all starts, of the least mean of a span that covers it.
WITH steps AS (
    SELECT floor(round(100 * pred_success, 6))::INT AS score_pct, count(*) AS pairs,
           count(*) FILTER (relevant) AS relevant_pairs
    FROM backtest_results WHERE signing_id IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT a.score_pct AS low, b.score_pct AS high, sum(s.relevant_pairs) / sum(s.pairs) AS mean
    FROM steps s JOIN steps a ON a.score_pct <= s.score_pct JOIN steps b ON b.score_pct >= s.score_pct GROUP BY ALL
)
SELECT score_pct, pairs, relevant_pairs, max(least_mean) AS probability
FROM (SELECT steps.*, low, min(mean) AS least_mean FROM steps JOIN spans ON score_pct BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL
