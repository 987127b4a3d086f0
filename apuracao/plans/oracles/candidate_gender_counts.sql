WITH o AS (SELECT * FROM (VALUES (6), (7)) t(CD_CARGO)),
c AS (
  SELECT cd_cargo, count(*) AS n_total,
         sum(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END) AS n_mulheres,
         sum(CASE WHEN ds_genero = 'FEMININO' THEN 1 ELSE 0 END) AS n_mulheres_exato
  FROM candidates WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1
)
SELECT CAST(o.CD_CARGO AS TINYINT) AS CD_CARGO, CAST(COALESCE(n_total, 0) AS BIGINT) AS n_total,
       CAST(COALESCE(n_mulheres, 0) AS BIGINT) AS n_mulheres,
       CAST(COALESCE(n_total, 0) - COALESCE(n_mulheres, 0) AS BIGINT) AS n_outros,
       CAST(COALESCE(n_mulheres_exato, 0) AS BIGINT) AS n_mulheres_exato
FROM o LEFT JOIN c ON o.CD_CARGO = c.cd_cargo
