WITH pres AS (
  SELECT sg_uf, cd_municipio, nm_municipio, nr_zona, nr_votavel, qt_votos
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
    AND sg_uf IS NOT NULL AND cd_municipio IS NOT NULL AND nm_municipio IS NOT NULL
), zone AS (
  SELECT sg_uf, cd_municipio, nm_municipio, nr_zona,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS a,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS b
  FROM pres WHERE nr_zona IS NOT NULL GROUP BY 1, 2, 3, 4
), town AS (
  SELECT sg_uf, cd_municipio, nm_municipio,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS a,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS b
  FROM pres GROUP BY 1, 2, 3
), s AS (
  SELECT z.sg_uf, z.cd_municipio, z.nm_municipio, z.nr_zona, z.a, z.b,
         CASE WHEN z.a + z.b > 0 THEN 100.0 * CAST(z.a AS DOUBLE) / CAST(z.a + z.b AS DOUBLE)
              ELSE 0.0 END AS perc,
         CASE WHEN t.a + t.b > 0 THEN 100.0 * CAST(t.a AS DOUBLE) / CAST(t.a + t.b AS DOUBLE)
              ELSE 0.0 END AS tperc
  FROM zone z JOIN town t USING (sg_uf, cd_municipio, nm_municipio)
)
SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
       nr_zona AS NR_ZONA, a AS votos_lula, b AS votos_bolsonaro, a + b AS votos_validos,
       perc AS perc_lula, tperc AS perc_lula_municipio,
       CASE WHEN perc > 50 THEN 1 ELSE 0 END AS grupo_lula,
       CASE WHEN tperc > 50 THEN 1 ELSE 0 END AS grupo_lula_municipio,
       (CASE WHEN perc > 50 THEN 1 ELSE 0 END) <> (CASE WHEN tperc > 50 THEN 1 ELSE 0 END) AS diverge
FROM s
