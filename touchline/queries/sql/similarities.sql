-- uses: vectors
SELECT a.entry_id AS subject_id, b.entry_id, a.season,
       coalesce((list_dot_product(a.scaled, b.scaled) + if(a.pos IS NOT DISTINCT FROM b.pos, a.flag, 0))
                / nullif(sqrt((a.squared_length + a.flag) * (b.squared_length + b.flag)), 0), 0) AS similarity,
       (row_number() OVER (PARTITION BY a.entry_id ORDER BY round(similarity, 9) DESC, b.entry_id))::INT AS place
FROM vectors a JOIN vectors b ON a.season = b.season AND a.entry_id <> b.entry_id
