WITH a AS (
  SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
         COALESCE(SUM(CASE WHEN nr_turno = 1 AND nr_votavel = 13 THEN qt_votos END), 0) AS a1,
         COALESCE(SUM(CASE WHEN nr_turno = 1 AND nr_votavel = 22 THEN qt_votos END), 0) AS b1,
         COALESCE(SUM(CASE WHEN nr_turno = 2 AND nr_votavel = 13 THEN qt_votos END), 0) AS a2,
         COALESCE(SUM(CASE WHEN nr_turno = 2 AND nr_votavel = 22 THEN qt_votos END), 0) AS b2
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno IN (1, 2) AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
  GROUP BY 1, 2, 3
), s AS (
  SELECT SG_UF, CD_MUNICIPIO, NM_MUNICIPIO,
         100.0 * CAST(a1 AS DOUBLE) / CAST(NULLIF(a1 + b1, 0) AS DOUBLE) AS perc_lula_t1,
         100.0 * CAST(a2 AS DOUBLE) / CAST(NULLIF(a2 + b2, 0) AS DOUBLE) AS perc_lula_t2
  FROM a
)
SELECT *, perc_lula_t2 - perc_lula_t1 AS variacao FROM s
