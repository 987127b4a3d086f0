WITH r AS (
  SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS votos_lula,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS votos_bolsonaro
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
    AND sg_uf IS NOT NULL AND cd_municipio IS NOT NULL AND nm_municipio IS NOT NULL
  GROUP BY 1, 2, 3
), s AS (
  SELECT *, votos_lula + votos_bolsonaro AS total_validos_pres,
         round_even(100.0 * CAST(votos_lula AS DOUBLE)
                    / CAST(NULLIF(votos_lula + votos_bolsonaro, 0) AS DOUBLE) * 100, 0) / 100 AS perc_lula
  FROM r
)
SELECT SG_UF, CD_MUNICIPIO, NM_MUNICIPIO, votos_lula, votos_bolsonaro, total_validos_pres, perc_lula,
       CASE WHEN perc_lula < 50 THEN 'menos_50_lula' ELSE 'mais_50_lula' END AS grupo_lula
FROM s
