-- uses: entries
SELECT season, squad, (row_number() OVER (PARTITION BY season ORDER BY squad))::INT AS squad_no,
       list_sort(list_distinct(list(comp))) AS comps, list(player ORDER BY player) AS players,
       coalesce(list(player ORDER BY player) FILTER (is_starter), []) AS starters
FROM entries WHERE squad IS NOT NULL GROUP BY season, squad
