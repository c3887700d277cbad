-- uses: signings, replacements
-- One row per transfer, starter and candidate; transfers and starters without any stay, with nulls.
SELECT t.* EXCLUDE (season), s.entry_id AS starter_id, s.player AS player_out, s.role AS pos_out, s.comp,
       CASE WHEN s.entry_id IS NOT NULL THEN coalesce(s.role = pos_in, false) END AS relevant,
       r.entry_id AS signing_id, r.place AS signing_place, r.similarity, r.valuation, r.success,
       coalesce(r.squad = squad_out, false) AS at_seller
FROM signings t
LEFT JOIN entries s ON s.season = t.season AND s.squad = squad_in AND s.is_starter
LEFT JOIN replacements r ON subject_id = s.entry_id AND r.player = player_in
