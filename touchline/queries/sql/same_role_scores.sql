-- uses: backtest_candidates
SELECT transfer_id, starter_id, player_out, coalesce(max(success), 0) AS score,
       row_number() OVER (PARTITION BY transfer_id ORDER BY starter_id) AS turn
FROM backtest_candidates WHERE relevant GROUP BY transfer_id, starter_id, player_out
