-- uses: request_lookup, replacements
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(success, 9) DESC, r.entry_id))::INT AS place,
       r.entry_id, player, squad, similarity, market_value, predicted_value, valuation, success,
       format('€{:,}', market_value) AS value_text, format('€{:,}', trunc(predicted_value)::BIGINT) AS predicted_text
FROM request_lookup q JOIN replacements r ON subject_id = q.entry_id AND r.place <= k
WHERE outcome = 'ok'
