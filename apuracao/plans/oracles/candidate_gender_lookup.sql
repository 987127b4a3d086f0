WITH c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), d AS (
  SELECT cd_cargo AS CD_CARGO, sg_uf AS SG_UF, nr_candidato AS NR_CANDIDATO,
         CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END AS flag, pos
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7)
)
SELECT CD_CARGO, SG_UF, NR_CANDIDATO, CAST(arg_max(flag, pos) AS INTEGER) AS eh_mulher,
       CAST(count(*) AS BIGINT) AS n_linhas
FROM d GROUP BY 1, 2, 3
