-- uses: metric_values
SELECT season, metric, min(x) AS lowest, max(x) AS highest, lowest = highest AS is_constant,
       count(*) FILTER (is_missing) AS missing
FROM metric_values GROUP BY season, metric
