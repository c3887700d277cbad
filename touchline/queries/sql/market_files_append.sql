SELECT season, nullif(nullif(comp, 'NA'), '') AS comp, nullif(nullif(squad, 'NA'), '') AS squad,
       count(*) AS listed, count(market_value) AS valued, sum(market_value)::BIGINT AS total_value,
       count(*) FILTER (last_club) AS last_club_rows,
       coalesce(sum(length(nullif(player, 'NA'))), 0)::BIGINT AS name_chars
FROM market_rows GROUP BY 1, 2, 3
