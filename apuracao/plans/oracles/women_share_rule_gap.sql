WITH c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), dv AS (
  SELECT sg_uf, cd_municipio, nm_municipio, nr_votavel, qt_votos FROM section_votes
  WHERE source_file <> 'votacao_secao_2022_BR.csv' AND nr_turno = 1 AND COALESCE(cd_cargo_pergunta, cd_cargo) = 6
), dsc AS (
  SELECT dv.sg_uf AS SG_UF, dv.cd_municipio AS CD_MUNICIPIO, dv.nm_municipio AS NM_MUNICIPIO,
         CASE WHEN COALESCE(SUM(qt_votos), 0) > 0
              THEN 100.0 * CAST(COALESCE(SUM(CASE WHEN lk.flag = 1 THEN qt_votos END), 0) AS DOUBLE) / CAST(SUM(qt_votos) AS DOUBLE)
              ELSE 0.0 END AS perc_regra_descritiva
  FROM dv LEFT JOIN lk ON dv.sg_uf = lk.sg_uf AND lk.cd_cargo = 6 AND dv.nr_votavel = lk.nr_candidato
  GROUP BY 1, 2, 3
), reg AS (
  SELECT sg_uf, nr_candidato, CASE WHEN ds_genero = 'FEMININO' THEN 1 ELSE 0 END AS flag
  FROM candidates WHERE cd_cargo = 6 AND nr_turno = 1
), v AS (
  SELECT sg_uf, cd_municipio, nm_municipio, nr_votavel, qt_votos
  FROM section_votes
  WHERE source_file <> 'votacao_secao_2022_BR.csv' AND nr_turno = 1
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 6
), a AS (
  SELECT v.sg_uf AS SG_UF, v.cd_municipio AS CD_MUNICIPIO, v.nm_municipio AS NM_MUNICIPIO,
         CAST(COALESCE(SUM(qt_votos), 0) AS BIGINT) AS total_votos_dep,
         CAST(COALESCE(SUM(qt_votos * COALESCE(reg.flag, 0)), 0) AS BIGINT) AS votos_em_mulheres
  FROM v LEFT JOIN reg ON v.sg_uf = reg.sg_uf AND v.nr_votavel = reg.nr_candidato
  GROUP BY 1, 2, 3
), inf AS (
  SELECT SG_UF, CD_MUNICIPIO, NM_MUNICIPIO, CASE WHEN total_votos_dep > 0
         THEN 100.0 * CAST(votos_em_mulheres AS DOUBLE) / CAST(total_votos_dep AS DOUBLE) ELSE 0.0 END AS perc_regra_inferencial
  FROM a
)
SELECT dsc.SG_UF, dsc.CD_MUNICIPIO, dsc.NM_MUNICIPIO, perc_regra_descritiva, perc_regra_inferencial,
       perc_regra_inferencial - perc_regra_descritiva AS diferenca
FROM dsc JOIN inf ON dsc.SG_UF = inf.SG_UF AND dsc.CD_MUNICIPIO = inf.CD_MUNICIPIO AND dsc.NM_MUNICIPIO = inf.NM_MUNICIPIO
