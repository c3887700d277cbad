-- uses: entries
SELECT *, exp(intercept + 15 * slope) AS value_at_15
FROM (
    SELECT season, role, count(*) AS entries,
           if(min(matches) = max(matches) OR min(y) = max(y), 0, regr_slope(y, matches)) AS slope,
           avg(y) - slope * avg(matches) AS intercept
    FROM (SELECT *, ln(market_value) AS y FROM entries WHERE market_value > 0 AND role IS NOT NULL)
    GROUP BY season, role
)
