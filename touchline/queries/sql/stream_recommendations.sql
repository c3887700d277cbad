-- uses: recommend_players_job
SELECT * EXCLUDE (value_text, predicted_text)
FROM recommend_players_job JOIN (SELECT DISTINCT request_id, requested_at FROM scout_requests) USING (request_id)
