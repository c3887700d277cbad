-- uses: named_cells
WITH sums AS (
    SELECT season, name, nation_code, years, metric, count(DISTINCT squad)::INT AS clubs,
           coalesce(sum(number), 0)::DOUBLE AS total
    FROM named_cells WHERE kind = 'Goalkeeping' AND nation_code IS NOT NULL AND years IS NOT NULL GROUP BY ALL
), keepers AS (
    SELECT season, name AS player, nation_code AS nation, years AS age, clubs,
           map(list(metric), list(if(metric = 'min_90' AND total < 1, round_even(total, 0), total))) AS t
    FROM sums GROUP BY ALL
), rated AS (
    SELECT * EXCLUDE (t), t['mp'] AS mp, t['starts'] AS starts, t['mins'] AS mins, t['min_90'] AS min_90,
           t['ga'] AS ga, t['sota'] AS sota, t['saves'] AS saves, t['cs'] AS cs, t['pka'] AS pka,
           t['pksv'] AS pksv, if(min_90 > 0, ga / min_90, 0) AS ga_90,
           if(sota > 0, (sota - ga) / sota * 100, 0) AS save_pct,
           if(starts > 0, cs / starts * 100, 0) AS cs_pct, if(pka > 0, pksv / pka * 100, 0) AS pk_pct
    FROM keepers
)
SELECT season, player, nation, age, clubs,
       round_even(COLUMNS(* EXCLUDE (season, player, nation, age, clubs)) * 100, 0) / 100
FROM rated
