-- uses: named_cells
WITH counting AS (
    SELECT * FROM named_cells WHERE kind = 'StandardStats' AND nation_code IS NOT NULL AND years IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY season, name, nation_code, years, squad ORDER BY loaded_at DESC, stat_id DESC) = 1
), sums AS (
    SELECT season, name AS player, nation_code AS nation, years AS age, count(DISTINCT squad)::INT AS clubs,
           coalesce(sum(number) FILTER (metric = 'mins'), 0)::DOUBLE AS mins,
           coalesce(sum(number) FILTER (metric = 'min_90'), 0)::DOUBLE AS matches,
           coalesce(sum(number) FILTER (metric = 'gls'), 0)::DOUBLE AS gls,
           coalesce(sum(number) FILTER (metric = 'ast'), 0)::DOUBLE AS ast
    FROM counting GROUP BY season, name, nation_code, years
)
SELECT season, player, nation, age, clubs, mins, if(matches < 1, round_even(matches, 0), matches) AS min_90,
       gls, ast, if(min_90 > 0, gls / min_90, 0) AS gls_90, if(min_90 > 0, ast / min_90, 0) AS ast_90
FROM sums
