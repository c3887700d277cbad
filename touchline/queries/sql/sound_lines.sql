-- uses: checked_lines
SELECT parsed.*, coalesce(mapped_text, token) AS nation_code, mapped_text IS NOT NULL AS token_listed
FROM (
    SELECT *, split_part(player, '\', 1) AS name, comp[instr(comp, ' ') + 1:] AS league,
           coalesce(regexp_extract_all(nation, '\S+')[2], nation) AS token,
           CASE WHEN regexp_full_match(age, '[0-9]{1,9}') THEN age::INT END AS years
    FROM checked_lines WHERE reason IS NULL
) parsed
LEFT JOIN code_maps ON map_name = 'nation_code' AND raw_text = token
