WITH pres AS (
  SELECT * FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
    AND sg_uf IS NOT NULL AND cd_municipio IS NOT NULL AND nm_municipio IS NOT NULL
), delivered AS (
  SELECT sg_uf, cd_municipio, nm_municipio, COUNT(*) AS n,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS a,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS b
  FROM pres GROUP BY 1, 2, 3
), uniq AS (
  SELECT sg_uf, cd_municipio, nm_municipio, COUNT(*) AS n,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS a,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS b
  FROM (SELECT DISTINCT * FROM pres) GROUP BY 1, 2, 3
), s AS (
  SELECT d.sg_uf, d.cd_municipio, d.nm_municipio, d.a, d.b, d.n - u.n AS linhas_repetidas,
         u.a AS ua, u.b AS ub,
         CASE WHEN d.a + d.b > 0 THEN 100.0 * CAST(d.a AS DOUBLE) / CAST(d.a + d.b AS DOUBLE)
              ELSE 0.0 END AS perc,
         CASE WHEN u.a + u.b > 0 THEN 100.0 * CAST(u.a AS DOUBLE) / CAST(u.a + u.b AS DOUBLE)
              ELSE 0.0 END AS uperc
  FROM delivered d JOIN uniq u USING (sg_uf, cd_municipio, nm_municipio)
)
SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
       a AS votos_lula, b AS votos_bolsonaro, perc AS perc_lula,
       CASE WHEN perc > 50 THEN 1 ELSE 0 END AS grupo_lula,
       CAST(linhas_repetidas AS BIGINT) AS linhas_repetidas,
       ua AS votos_lula_unicos, ub AS votos_bolsonaro_unicos, uperc AS perc_lula_unicos,
       CASE WHEN uperc > 50 THEN 1 ELSE 0 END AS grupo_lula_unicos,
       (CASE WHEN perc > 50 THEN 1 ELSE 0 END) <> (CASE WHEN uperc > 50 THEN 1 ELSE 0 END) AS muda_grupo
FROM s
