-- uses: entries, feature_ranges
-- A position's flag is 1 for its own entries, unless the whole season has that position.
SELECT entries.*, scaled, list_dot_product(scaled, scaled) AS squared_length,
       (count(DISTINCT coalesce('+' || pos, '')) OVER (PARTITION BY season) > 1)::INT AS flag
FROM entries JOIN (
    SELECT entry_id, list(if(is_constant, 0, (x - lowest) / (highest - lowest)) ORDER BY metric) AS scaled
    FROM metric_values JOIN feature_ranges USING (season, metric) GROUP BY entry_id
) USING (entry_id)
