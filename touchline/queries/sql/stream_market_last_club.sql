-- uses: market_last_club
SELECT * FROM market_last_club
