-- uses: backtest_candidates
SELECT transfer_id, transfer_year, starter_id, relevant, if(listed, signing_id, NULL) AS signing_id,
       if(listed, signing_place, NULL) AS signing_place, score > 0.85 AS pred_relevant, score AS pred_success
FROM (
    SELECT *, signing_place <= 3000 AS listed,
           CASE WHEN listed THEN success WHEN starter_id IS NOT NULL THEN 0 END AS score
    FROM backtest_candidates
    QUALIFY row_number() OVER (
        PARTITION BY transfer_id, starter_id
        ORDER BY listed DESC, at_seller DESC, round(success, 9) DESC, signing_id) = 1
)
