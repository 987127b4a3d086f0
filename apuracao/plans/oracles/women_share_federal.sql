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
)
SELECT *, CASE WHEN total_votos_dep > 0
               THEN 100.0 * CAST(votos_em_mulheres AS DOUBLE) / CAST(total_votos_dep AS DOUBLE)
               ELSE 0.0 END AS perc_votos_mulheres
FROM a
