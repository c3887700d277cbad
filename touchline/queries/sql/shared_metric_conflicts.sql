-- uses: named_cells
SELECT season, player, nation, pos, squad, comp, age, born, metric,
       (count(DISTINCT number) + bool_or(number IS NULL)::INT)::INT AS versions,
       min(number)::DOUBLE AS lowest, max(number)::DOUBLE AS highest, bool_or(number IS NULL) AS has_null
FROM named_cells
WHERE NOT (kind = 'Goalkeeping' AND metric IN ('mp', 'starts', 'mins', 'min_90'))
GROUP BY ALL HAVING count(DISTINCT kind) > 1 AND versions > 1
