WITH c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag,
         arg_max(nr_partido, pos) AS partido
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), a AS (
  SELECT v.sg_uf AS SG_UF, v.cd_municipio AS CD_MUNICIPIO, v.nr_zona AS NR_ZONA, v.nr_secao AS NR_SECAO,
         CAST(COALESCE(v.cd_cargo_pergunta, v.cd_cargo) AS TINYINT) AS CD_CARGO,
         CAST(COALESCE(SUM(qt_votos), 0) AS BIGINT) AS total_votos,
         CAST(COALESCE(SUM(CASE WHEN lk.flag = 1 THEN qt_votos END), 0) AS BIGINT) AS votos_mulheres
  FROM section_votes v LEFT JOIN lk ON v.sg_uf = lk.sg_uf AND COALESCE(v.cd_cargo_pergunta, v.cd_cargo) = lk.cd_cargo AND v.nr_votavel = lk.nr_candidato
  WHERE source_file <> 'votacao_secao_2022_BR.csv' AND v.nr_turno = 1 AND COALESCE(v.cd_cargo_pergunta, v.cd_cargo) IN (6, 7)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *, 100.0 * CAST(votos_mulheres AS DOUBLE) / CAST(NULLIF(total_votos, 0) AS DOUBLE) AS perc_votos_mulheres FROM a
