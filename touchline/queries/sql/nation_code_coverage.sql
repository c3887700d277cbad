-- uses: sound_lines
SELECT token, nation_code AS nation, token_listed AS listed, nation_code IS DISTINCT FROM token AS rewritten,
       stat_lines, names, (SELECT count(*) FROM market_rows m WHERE m.nation = nation_code) AS market_lines
FROM (
    SELECT token, nation_code, token_listed, count(*) AS stat_lines, count(DISTINCT name) AS names
    FROM sound_lines GROUP BY ALL
)
