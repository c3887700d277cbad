-- uses: sound_lines
SELECT stat_id, season, player, squad,
       list_filter(kinds, lambda k: NOT list_contains(seen, k) AND (k <> 'Goalkeeping' OR pos LIKE 'GK%'))
           AS missing_kinds,
       list_filter(kinds, lambda k: len(list_filter(seen, lambda s: s = k)) > 1) AS repeated_kinds
FROM (
    SELECT min(stat_id) AS stat_id, season, player, squad, pos, list(kind) AS seen,
           (SELECT list_sort(list(DISTINCT kind)) FROM stat_columns) AS kinds
    FROM sound_lines GROUP BY season, player, nation, pos, squad, comp, age, born
)
WHERE len(missing_kinds) + len(repeated_kinds) > 0
