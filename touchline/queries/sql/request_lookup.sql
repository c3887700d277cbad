-- uses: entries
SELECT request_id, coalesce(top_k, 50) AS k, count(e.entry_id) AS matches, min(e.entry_id) AS entry_id,
       CASE WHEN r.season IS NULL OR r.squad IS NULL OR r.player IS NULL THEN 'incomplete'
            WHEN k NOT BETWEEN 0 AND 100 THEN 'bad_k'
            WHEN r.season NOT IN (SELECT season FROM entries) THEN 'unknown_season'
            WHEN NOT EXISTS (FROM entries o WHERE o.season = r.season AND o.squad = r.squad) THEN 'unknown_squad'
            WHEN count(e.entry_id) = 0 THEN 'unknown_player'
            ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT * FROM scout_requests) r
LEFT JOIN entries e ON e.season = r.season AND e.squad = r.squad AND e.player = r.player
GROUP BY request_id, top_k, r.season, r.squad, r.player
