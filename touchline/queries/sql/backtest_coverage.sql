-- uses: entries, signings
SELECT transfer_id, transfer_year, count(*) FILTER (squad = squad_in AND is_starter) AS starters,
       count(*) FILTER (player = player_in) AS named, count(e.market_value) FILTER (player = player_in) AS valued,
       CASE WHEN count(entry_id) = 0 THEN 'no_season'
            WHEN count(*) FILTER (squad = squad_in) = 0 THEN 'unknown_buyer'
            WHEN starters = 0 THEN 'no_starters'
            WHEN named = 0 THEN 'unknown_signing'
            WHEN valued = 0 THEN 'unvalued_signing'
            ELSE 'scored' END AS outcome
FROM signings LEFT JOIN entries e USING (season) GROUP BY transfer_id, transfer_year
