-- uses: checked_lines
SELECT season, kind, count(*) FILTER (reason IS NULL) AS stored_rows, count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND delivery > first_build) AS late_rows,
       builds::INT AS builds, last_build::INT AS last_build
FROM (
    SELECT *, min(delivery) OVER seasons AS first_build, max(delivery) OVER seasons AS last_build,
           count(DISTINCT delivery) OVER seasons AS builds
    FROM (SELECT *, year(make_timestamp(epoch_us(loaded_at))) AS delivery FROM checked_lines)
    WINDOW seasons AS (PARTITION BY season)
)
GROUP BY ALL
