-- uses: same_role_scores
SELECT transfer_id, count(s.starter_id) AS starters,
       first(s.starter_id ORDER BY round(score, 9) DESC, turn) FILTER (score > 0) AS starter_id,
       first(s.player_out ORDER BY round(score, 9) DESC, turn) FILTER (score > 0) AS player_out,
       coalesce(max(score) FILTER (score > 0), 0) AS best_success, best_success > 0.85 AS recommended
FROM transfers LEFT JOIN same_role_scores s USING (transfer_id) GROUP BY transfer_id
