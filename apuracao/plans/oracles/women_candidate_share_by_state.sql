SELECT sg_uf AS SG_UF, cd_cargo AS CD_CARGO, CAST(count(*) AS BIGINT) AS n_candidaturas,
       CAST(sum(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END) AS BIGINT) AS n_mulheres,
       100.0 * sum(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END) / count(*) AS perc_mulheres
FROM candidates WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2
