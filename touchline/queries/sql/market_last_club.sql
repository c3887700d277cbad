SELECT market_id, season, player, born, nation, comp, squad, pos, market_value, last_club,
       count(*) OVER players AS listings
FROM market_rows
WINDOW players AS (PARTITION BY season, player, born, nation)
QUALIFY row_number() OVER (players ORDER BY last_club DESC NULLS FIRST, market_id DESC) = 1
