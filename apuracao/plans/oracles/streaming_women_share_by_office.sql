WITH c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), v AS (
  SELECT sg_uf, cd_municipio, COALESCE(cd_cargo_pergunta, cd_cargo) AS office, nr_votavel, qt_votos
  FROM section_votes
  WHERE source_file <> 'votacao_secao_2022_BR.csv' AND nr_turno = 1
    AND COALESCE(cd_cargo_pergunta, cd_cargo) IN (6, 7)
), a AS (
  SELECT v.sg_uf AS SG_UF, v.cd_municipio AS CD_MUNICIPIO, CAST(v.office AS TINYINT) AS CD_CARGO,
         CAST(COALESCE(SUM(qt_votos), 0) AS BIGINT) AS total_votos,
         CAST(COALESCE(SUM(CASE WHEN lk.flag = 1 THEN qt_votos END), 0) AS BIGINT) AS votos_mulheres
  FROM v LEFT JOIN lk ON v.sg_uf = lk.sg_uf AND v.office = lk.cd_cargo AND v.nr_votavel = lk.nr_candidato
  WHERE v.sg_uf IS NOT NULL AND v.cd_municipio IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN total_votos > 0
               THEN round_even(100.0 * CAST(votos_mulheres AS DOUBLE) / CAST(total_votos AS DOUBLE) * 100, 0) / 100
               ELSE 0.0 END AS perc_votos_mulheres
FROM a
