WITH r AS (
  SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS votos_lula,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS votos_bolsonaro
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
  GROUP BY 1, 2, 3
), s AS (
  SELECT *, votos_lula + votos_bolsonaro AS votos_validos,
         CASE WHEN votos_lula + votos_bolsonaro > 0
              THEN 100.0 * CAST(votos_lula AS DOUBLE) / CAST(votos_lula + votos_bolsonaro AS DOUBLE)
              ELSE 0.0 END AS perc_lula
  FROM r
)
SELECT SG_UF, CD_MUNICIPIO, NM_MUNICIPIO, votos_lula, votos_bolsonaro, votos_validos, perc_lula,
       CASE WHEN perc_lula > 50 THEN 1 ELSE 0 END AS grupo_lula
FROM s
