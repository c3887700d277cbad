-- uses: backtest_results
SELECT transfer_year, cell, cell IN ('TP', 'FN') AS relevant, cell IN ('TP', 'FP') AS pred_relevant,
       count(*) FILTER (cell = actual) AS pairs, pairs / count(*) AS share
FROM (
    SELECT transfer_year, unnest(['TP', 'FN', 'FP', 'TN']) AS cell,
           if(relevant = pred_relevant, 'T', 'F') || if(pred_relevant, 'P', 'N') AS actual
    FROM backtest_results WHERE starter_id IS NOT NULL
)
GROUP BY transfer_year, cell
