SELECT text, array_to_string(list_transform(regexp_extract_all(text, '(?s).'), lambda c: coalesce(plain[c], c)), '')
           AS folded
FROM (
    SELECT text, (SELECT map(list(raw_text), list(mapped_text)) FROM code_maps WHERE map_name = 'ascii') AS plain
    FROM (SELECT player AS text FROM player_seasons UNION SELECT player_in FROM transfers)
)
