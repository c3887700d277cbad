-- uses: sound_lines
SELECT season, comp, list_sort(list_distinct(coalesce(ours, []))) AS stat_squads,
       list_sort(list_distinct(coalesce(theirs, []))) AS market_squads,
       len(stat_squads) = len(market_squads) AS same_size
FROM (SELECT season, league AS comp, list(squad) AS ours FROM sound_lines GROUP BY season, league)
FULL JOIN (SELECT season, comp, list(squad) AS theirs FROM market_rows GROUP BY ALL) USING (season, comp)
