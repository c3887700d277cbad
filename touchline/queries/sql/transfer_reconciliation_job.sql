-- uses: entries, folded_names
WITH known AS (
    SELECT entry_id, season, folded, nation, born, squad, try_cast(season[:4] AS INT) AS y
    FROM entries JOIN folded_names ON text = player WHERE nation IS NOT NULL AND born IS NOT NULL AND squad IS NOT NULL
), moves AS (
    SELECT e.entry_id, e.y, e.folded, e.nation, e.squad, arg_min(p.squad, p.entry_id) AS squad_out
    FROM known e JOIN known p USING (folded, nation, born)
    WHERE e.season = e.y || '_' || (e.y + 1) AND p.season = (e.y - 1) || '_' || e.y
    GROUP BY ALL HAVING NOT bool_or(p.squad = e.squad)
), moved AS (
    SELECT y AS transfer_year, folded AS player, nation, squad AS squad_in,
           min(entry_id) AS entry_id, arg_min(squad_out, entry_id) AS squad_out
    FROM moves GROUP BY ALL
), recorded AS (
    SELECT transfer_year, folded AS player, nation_in AS nation, squad_in,
           min(transfer_id) AS transfer_id, count(*) AS n, list(squad_out) AS sellers
    FROM transfers JOIN folded_names ON text = player_in WHERE nation_in IS NOT NULL AND squad_in IS NOT NULL
    GROUP BY ALL
)
SELECT transfer_year, player, nation, squad_in, entry_id, squad_out, transfer_id, coalesce(n, 0) AS records,
       CASE WHEN entry_id IS NULL THEN 'unseen'
            WHEN transfer_id IS NULL THEN 'unrecorded'
            WHEN list_contains(sellers, squad_out) THEN 'confirmed'
            ELSE 'other_seller' END AS outcome
FROM moved FULL JOIN recorded USING (transfer_year, player, nation, squad_in)
