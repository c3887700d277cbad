SELECT entry_id, season, player, nation, pos, squad, comp, age, born, market_value, pos[:2] AS role,
       if(isfinite(min_90), min_90, 0) AS matches, matches > 15 AS is_starter
FROM player_seasons
