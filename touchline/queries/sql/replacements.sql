-- uses: similarities, rated_entries
SELECT subject_id, place, similarity, rated_entries.*, 0.99::DOUBLE * similarity + 0.01::DOUBLE * valuation AS success
FROM similarities JOIN rated_entries USING (entry_id) WHERE market_value IS NOT NULL
