-- uses: entries, signings, folded_names
WITH counted AS (
    SELECT transfer_id, t.season, squad_in, count(entry_id) AS namesakes,
           count(*) FILTER (squad = squad_out) AS at_seller,
           count(entry_id) FILTER (NOT coalesce(squad = squad_in, false)) AS elsewhere
    FROM (FROM signings LEFT JOIN folded_names ON text = player_in) t
    LEFT JOIN (FROM entries JOIN folded_names ON text = player) e
           ON e.season = t.season AND e.folded = t.folded AND nation = nation_in
    GROUP BY ALL
), judged AS (
    SELECT transfer_id, namesakes, at_seller, elsewhere,
           CASE WHEN NOT EXISTS (FROM entries e WHERE e.season = c.season AND squad = squad_in) THEN 'unknown_buyer'
                WHEN at_seller = 1 THEN 'at_seller'
                WHEN elsewhere = 1 THEN 'elsewhere'
                WHEN namesakes = 0 THEN 'unknown_player'
                WHEN elsewhere = 0 THEN 'already_at_buyer'
                ELSE 'ambiguous' END AS verdict
    FROM counted c
)
SELECT *, verdict IN ('at_seller', 'elsewhere') AS eligible FROM judged
