SELECT stat_rows.*, len(cells)::INT AS cells_found, width::INT AS cells_expected,
       CASE WHEN width IS NULL THEN 'unknown_kind'
            WHEN len(cells) IS DISTINCT FROM width THEN 'wrong_width'
            WHEN player IS NULL THEN 'no_player'
            WHEN squad IS NULL THEN 'no_squad'
            WHEN comp IS NULL OR NOT contains(comp, ' ') THEN 'bad_comp' END AS reason
FROM stat_rows LEFT JOIN (SELECT kind, count(*) AS width FROM stat_columns GROUP BY kind) USING (kind)
