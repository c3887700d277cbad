-- uses: entries
SELECT entry_id, if(role = 'GK', 1, 0) AS pos_gk, if(role = 'DF', 1, 0) AS pos_df,
       if(role = 'MF', 1, 0) AS pos_mf, if(role = 'FW', 1, 0) AS pos_fw,
       list_transform(leagues, lambda term: if(term = 'comp=' || comp, 1, 0)) AS comp_flags,
       if(role IN ('GK', 'DF', 'MF', 'FW'), role, '') AS decoded_role
FROM (SELECT *, (SELECT list(term ORDER BY term) FROM value_model WHERE term LIKE 'comp=%') AS leagues FROM entries)
WHERE market_value IS NOT NULL
