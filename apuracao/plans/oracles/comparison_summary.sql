WITH reg AS (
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
), wsf AS (
  SELECT *, CASE WHEN total_votos_dep > 0
               THEN 100.0 * CAST(votos_em_mulheres AS DOUBLE) / CAST(total_votos_dep AS DOUBLE)
               ELSE 0.0 END AS perc_votos_mulheres FROM a
), pres AS (
  SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS votos_lula,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS votos_bolsonaro
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
  GROUP BY 1, 2, 3
), rs AS (
  SELECT *, votos_lula + votos_bolsonaro AS votos_validos,
         CASE WHEN votos_lula + votos_bolsonaro > 0 THEN 100.0 * CAST(votos_lula AS DOUBLE) / CAST(votos_lula + votos_bolsonaro AS DOUBLE) ELSE 0.0 END AS perc_lula FROM pres
), ct AS (
  SELECT rs.SG_UF, rs.CD_MUNICIPIO, rs.NM_MUNICIPIO, votos_lula, votos_bolsonaro, votos_validos, perc_lula,
         CASE WHEN perc_lula > 50 THEN 1 ELSE 0 END AS grupo_lula, total_votos_dep, votos_em_mulheres,
         perc_votos_mulheres
  FROM rs JOIN wsf ON rs.SG_UF = wsf.SG_UF AND rs.CD_MUNICIPIO = wsf.CD_MUNICIPIO AND rs.NM_MUNICIPIO = wsf.NM_MUNICIPIO
), labels AS (SELECT * FROM (VALUES (1, 'Municípios Lula >50%'), (0, 'Municípios Lula <=50%')) t(g, Grupo)),
s AS (
  SELECT grupo_lula, count(perc_votos_mulheres) AS n, avg(perc_votos_mulheres) AS Media,
         median(perc_votos_mulheres) AS Mediana, stddev_samp(perc_votos_mulheres) AS Desvio_Padrao,
         min(perc_votos_mulheres) AS Minimo, max(perc_votos_mulheres) AS Maximo
  FROM ct GROUP BY 1
)
SELECT Grupo, CAST(COALESCE(n, 0) AS BIGINT) AS N, Media, Mediana, Desvio_Padrao, Minimo, Maximo
FROM labels LEFT JOIN s ON labels.g = s.grupo_lula
