-- uses: backtest_results
SELECT valuation_pct::INT AS valuation_pct, threshold_pct::INT AS threshold_pct,
       count(*) FILTER (relevant AND passes) AS tp, count(*) FILTER (relevant AND NOT passes) AS fn,
       count(*) FILTER (NOT relevant AND passes) AS fp, count(*) FILTER (NOT relevant AND NOT passes) AS tn,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM (
    SELECT *, valuation_pct / 100 AS w,
           round(coalesce((1 - w) * similarity + w * valuation, 0), 9) > threshold_pct / 100 AS passes
    FROM (
        SELECT *, unnest(range(50, 100, 5)) AS threshold_pct
        FROM (SELECT relevant, similarity, valuation, unnest([0, 1, 5, 10, 25]) AS valuation_pct FROM backtest_results)
    )
)
GROUP BY 1, 2
