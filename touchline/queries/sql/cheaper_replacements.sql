-- uses: replacements
SELECT subject_id AS starter_id,
       (row_number() OVER best_first)::INT AS place,
       r.entry_id, similarity, success, e.market_value - r.market_value AS saving
FROM entries e JOIN replacements r ON subject_id = e.entry_id
WHERE e.is_starter AND r.squad <> e.squad AND r.market_value > 0 AND r.market_value < e.market_value
WINDOW best_first AS (PARTITION BY subject_id ORDER BY round(success, 9) DESC, r.entry_id)
QUALIFY row_number() OVER best_first <= 5
