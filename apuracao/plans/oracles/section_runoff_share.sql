WITH a AS (
  SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nr_zona AS NR_ZONA, nr_secao AS NR_SECAO,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS votos_lula,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS votos_bolsonaro
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2 AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
  GROUP BY 1, 2, 3, 4
)
SELECT *, 100.0 * CAST(votos_lula AS DOUBLE) / CAST(NULLIF(votos_lula + votos_bolsonaro, 0) AS DOUBLE) AS perc_lula FROM a
