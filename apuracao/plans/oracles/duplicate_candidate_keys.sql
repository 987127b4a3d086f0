WITH c AS (SELECT *, row_number() OVER () AS pos FROM candidates)
SELECT sg_uf AS SG_UF, cd_cargo AS CD_CARGO, nr_turno AS NR_TURNO, nr_candidato AS NR_CANDIDATO,
       CAST(count(*) AS BIGINT) AS n_linhas, CAST(count(DISTINCT ds_genero) AS BIGINT) AS n_generos,
       arg_max_null(ds_genero, pos) AS genero_ultimo
FROM c GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
