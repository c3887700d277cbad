-- uses: rated_entries, signings
WITH deals AS (
    SELECT * FROM signings WHERE squad_in IS NOT NULL AND fee > 0
    QUALIFY transfer_id = min(transfer_id) OVER (PARTITION BY transfer_year, squad_in, player_in, squad_out)
), priced AS (
    SELECT deals.*, predicted_value FROM deals JOIN rated_entries e ON e.season = deals.season AND player = player_in
    QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY coalesce(squad = squad_out, false) DESC, entry_id) = 1
)
SELECT transfer_year, squad_in, count(*) AS deals, sum(fee)::BIGINT AS total_fee,
       sum(predicted_value) AS total_predicted, sum(fee) / sum(predicted_value) AS premium,
       count(*) FILTER (fee > predicted_value) AS overpaid
FROM priced GROUP BY ALL
