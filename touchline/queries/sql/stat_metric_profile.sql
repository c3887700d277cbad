-- uses: named_cells
SELECT season, kind, metric, count(number) AS numbers, count(*) FILTER (coalesce(cell, '') = '') AS blanks,
       count(*) FILTER (cell <> '' AND number IS NULL) AS junk,
       min(number)::DOUBLE AS lowest, max(number)::DOUBLE AS highest, sum(number)::DOUBLE / count(number) AS mean
FROM named_cells GROUP BY ALL
