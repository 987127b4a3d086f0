SELECT cd_cargo AS CD_CARGO, ds_cargo AS DS_CARGO, CAST(count(*) AS BIGINT) AS n_linhas
FROM candidates GROUP BY 1, 2
