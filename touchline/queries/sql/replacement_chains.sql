WITH RECURSIVE links AS (
    SELECT transfer_id, coalesce(fee, 0) AS fee,
           (SELECT min(n.transfer_id) FROM transfers n
            WHERE n.transfer_year = t.transfer_year AND n.pos_in = t.pos_in AND n.squad_in = t.squad_out) AS successor
    FROM transfers t
), walks AS (
    SELECT [transfer_id] AS chain, fee, successor FROM links
    UNION ALL
    SELECT list_append(chain, transfer_id), walks.fee + links.fee, links.successor
    FROM walks JOIN links ON transfer_id = walks.successor WHERE NOT list_contains(chain, transfer_id)
)
SELECT chain[1] AS transfer_id, len(chain) AS chain_length, chain[-1] AS last_id,
       successor IS NOT NULL AS closed, fee AS total_fee
FROM walks WHERE successor IS NULL OR list_contains(chain, successor)
