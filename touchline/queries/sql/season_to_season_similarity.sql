-- uses: vectors
WITH kept AS (
    SELECT * FROM vectors WHERE born IS NOT NULL AND nation IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY season, player, born, nation)
)
SELECT a.entry_id, b.entry_id AS next_id, a.season, a.player,
       coalesce(list_dot_product(a.scaled, b.scaled) / nullif(sqrt(a.squared_length * b.squared_length), 0), 0)
           AS similarity,
       a.squad <> b.squad AS moved, b.market_value - a.market_value AS value_change
FROM kept a JOIN kept b USING (player, born, nation)
WHERE split_part(a.season, '_', 2) = split_part(b.season, '_', 1)
