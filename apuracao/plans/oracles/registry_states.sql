SELECT sg_uf AS SG_UF, CAST(count(*) AS BIGINT) AS n_linhas,
       CAST(sum(CASE WHEN nr_turno = 1 AND cd_cargo IN (6, 7) THEN 1 ELSE 0 END) AS BIGINT) AS n_deputados
FROM candidates GROUP BY 1
