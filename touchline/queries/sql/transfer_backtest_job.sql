-- uses: backtest_results
SELECT transfer_id, transfer_year, squad_in, player_in, nation_in, pos_in, market_value, squad_out, fee,
       starter_id, player_out, pos_out, relevant, signing_id, pred_relevant, pred_success
FROM backtest_results
