-- uses: recommend_players_job
WITH groups AS (
    SELECT metric, arg_min(kind, list_position([
        'StandardStats', 'Goalkeeping', 'Shooting', 'Passing', 'Pass_Types', 'Goal_and_Shot_Creation',
        'Defensive_Actions', 'Possession', 'Miscellaneous_Stats'], kind)) AS kind
    FROM stat_columns GROUP BY metric
), components AS (
    SELECT entry_id, list({
        'metric': metric, 'kind': kind, 'cell_no': cell_no, 'x': x,
        'scaled': if(is_constant, 0, (x - lowest) / (highest - lowest))} ORDER BY metric) AS parts
    FROM metric_values JOIN feature_ranges USING (season, metric)
    JOIN groups USING (metric) JOIN stat_columns USING (metric, kind)
    GROUP BY entry_id
), pairs AS (
    SELECT request_id, place, r.entry_id, a.entry_id AS subject_id,
           if(a.pos IS NOT DISTINCT FROM b.pos, a.flag, 0) AS flags,
           nullif(sqrt((a.squared_length + a.flag) * (b.squared_length + b.flag)), 0) AS lengths
    FROM recommend_players_job r JOIN request_lookup q USING (request_id)
    JOIN vectors a ON a.entry_id = q.entry_id JOIN vectors b ON b.entry_id = r.entry_id
), compared AS (
    SELECT p.*, unnest(ours.parts) AS a, unnest(theirs.parts) AS b
    FROM pairs p JOIN components ours ON ours.entry_id = subject_id
    JOIN components theirs ON theirs.entry_id = p.entry_id
), by_group AS (
    SELECT request_id, place, entry_id, a.kind AS metric_group,
           coalesce(sum(a.scaled * b.scaled / lengths), 0) AS contribution,
           min({'gap': -round(abs(a.scaled - b.scaled), 9), 'no': a.cell_no, 'metric': a.metric, 'a': a.x, 'b': b.x})
               FILTER (round(abs(a.scaled - b.scaled), 9) > 0) AS widest
    FROM compared
    GROUP BY ALL
)
SELECT * EXCLUDE (widest), widest.metric AS gap_metric, widest.a AS subject_value, widest.b AS entry_value FROM by_group
UNION ALL
SELECT request_id, place, entry_id, 'Position', coalesce(flags / lengths, 0), NULL, NULL, NULL FROM pairs
