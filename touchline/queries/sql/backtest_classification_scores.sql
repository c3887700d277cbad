-- uses: backtest_results
SELECT dimension, slice, count(*) AS pairs, avg((relevant = pred_relevant)::INT) AS accuracy,
       avg(relevant::INT) FILTER (pred_relevant) AS precision_score,
       avg(pred_relevant::INT) FILTER (relevant) AS recall_score,
       2 * precision_score * recall_score / nullif(precision_score + recall_score, 0) AS f1_score
FROM (
    SELECT relevant, pred_relevant, unnest(['all', 'year', 'role', 'league']) AS dimension,
           unnest(['all', transfer_year::VARCHAR, pos_in, comp]) AS slice
    FROM backtest_results WHERE starter_id IS NOT NULL
)
GROUP BY dimension, slice
