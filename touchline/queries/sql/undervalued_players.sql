-- uses: rated_entries
SELECT season, comp,
       (row_number() OVER (PARTITION BY season, comp ORDER BY round(bargain, 9) DESC, entry_id))::INT AS place,
       entry_id, player, squad, market_value, predicted_value, bargain
FROM (SELECT *, predicted_value / nullif(market_value, 0) AS bargain FROM rated_entries)
WHERE comp IS NOT NULL AND is_starter AND bargain >= 1
QUALIFY place <= 10
