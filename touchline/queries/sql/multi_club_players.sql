-- uses: named_cells
SELECT season, name AS player, nation_code AS nation, years AS age, list_sort(list(DISTINCT squad)) AS squads,
       count(DISTINCT league)::INT AS leagues, coalesce(sum(number), 0)::DOUBLE AS total_mins,
       first(squad ORDER BY at_club DESC, squad) AS main_squad
FROM (
    SELECT *, coalesce(sum(number) OVER (PARTITION BY season, name, nation_code, years, squad), 0) AS at_club
    FROM named_cells
    WHERE kind = 'StandardStats' AND metric = 'mins' AND nation_code IS NOT NULL AND years IS NOT NULL
)
GROUP BY season, name, nation_code, years HAVING count(DISTINCT squad) > 1
