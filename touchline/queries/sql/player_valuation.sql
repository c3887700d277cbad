-- uses: rated_entries
SELECT entry_id, season, player, market_value, predicted_value, valuation
FROM rated_entries WHERE market_value IS NOT NULL
