-- uses: entries, metric_values
WITH terms AS (
    SELECT entry_id, metric AS term, x FROM metric_values
    UNION ALL SELECT entry_id, unnest(['intercept', 'role=' || role, 'comp=' || comp]), 1 FROM entries
    UNION ALL SELECT entry_id, unnest(['age', 'born']), unnest([age, born]) FROM entries
)
SELECT entries.*, predicted_value,
       CASE WHEN market_value = 0 OR predicted_value / market_value >= 1 THEN 1
            WHEN predicted_value / market_value < -1 THEN -1
            ELSE predicted_value / market_value - 1 END AS valuation
FROM entries JOIN (
    SELECT entry_id, exp(sum(weight * x)) AS predicted_value FROM terms JOIN value_model USING (term) GROUP BY ALL
) USING (entry_id)
