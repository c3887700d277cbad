SELECT entry_id, season, role, metric, if(isfinite(raw), raw, 0) AS x, NOT coalesce(isfinite(raw), false) AS is_missing
FROM (SELECT * EXCLUDE (player, nation, pos, squad, comp, age, born, market_value), pos[:2] AS role FROM player_seasons)
UNPIVOT INCLUDE NULLS (raw FOR metric IN (COLUMNS(* EXCLUDE (entry_id, season, role))))
