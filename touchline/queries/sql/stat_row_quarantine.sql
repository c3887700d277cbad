-- uses: checked_lines
SELECT stat_id, season, kind, player, reason, cells_found, cells_expected
FROM checked_lines WHERE reason IS NOT NULL
