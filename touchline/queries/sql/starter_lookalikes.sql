-- uses: similarities
SELECT a.entry_id, a.season, count(b.entry_id) AS lookalikes,
       first(b.entry_id ORDER BY b.market_value, b.entry_id) FILTER (b.market_value > 0) AS cheapest_id,
       min(b.market_value) FILTER (b.market_value > 0) AS cheapest_value
FROM entries a
LEFT JOIN similarities s ON subject_id = a.entry_id AND round(similarity, 9) >= 0.95
LEFT JOIN entries b ON b.entry_id = s.entry_id AND b.is_starter
WHERE a.is_starter GROUP BY ALL
