-- uses: request_lookup, metric_values
WITH components AS (
    SELECT *, coalesce((x - min(x) OVER peers) / nullif(max(x) OVER peers - min(x) OVER peers, 0), 0) AS scaled
    FROM metric_values
    WHERE role = 'GK' AND metric IN (SELECT metric FROM stat_columns WHERE kind IN ('Goalkeeping', 'Passing'))
       OR role <> 'GK' AND metric IN (SELECT metric FROM stat_columns WHERE kind <> 'Goalkeeping')
    WINDOW peers AS (PARTITION BY season, role, metric)
), peers AS (
    SELECT entry_id, season, role, list(scaled ORDER BY metric) AS v, sqrt(sum(scaled * scaled)) AS norm
    FROM components GROUP BY ALL
)
SELECT request_id, a.entry_id AS subject_id, a.role,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(cosine, 9) DESC, b.entry_id))::INT AS place,
       b.entry_id, cosine AS similarity
FROM request_lookup r
JOIN peers a ON a.entry_id = r.entry_id
JOIN peers b ON b.season = a.season AND b.role = a.role AND b.entry_id <> a.entry_id,
LATERAL (SELECT coalesce(list_dot_product(a.v, b.v) / nullif(a.norm * b.norm, 0), 0) AS cosine)
WHERE outcome = 'ok'
QUALIFY place <= k
