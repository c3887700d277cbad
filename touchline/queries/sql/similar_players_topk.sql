-- uses: request_lookup, similarities
SELECT request_id, subject_id, place, s.entry_id, player, squad, similarity
FROM request_lookup r
JOIN similarities s ON subject_id = r.entry_id AND place <= k
JOIN entries e ON e.entry_id = s.entry_id
WHERE outcome = 'ok'
