-- uses: same_role_scores
SELECT transfer_id, coalesce(bool_or(score > 0.85), false) AS recommended,
       arg_min(s.starter_id, turn) FILTER (score > 0.85) AS starter_id,
       arg_min(s.player_out, turn) FILTER (score > 0.85) AS player_out,
       coalesce(arg_min(score, turn) FILTER (score > 0.85), 0) AS success,
       coalesce(min(turn) FILTER (score > 0.85), count(turn)) AS examined
FROM transfers LEFT JOIN same_role_scores s USING (transfer_id) GROUP BY transfer_id
