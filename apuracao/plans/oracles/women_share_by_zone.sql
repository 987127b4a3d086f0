WITH reg AS (
  SELECT sg_uf, nr_candidato, CASE WHEN ds_genero = 'FEMININO' THEN 1 ELSE 0 END AS flag
  FROM candidates WHERE cd_cargo = 6 AND nr_turno = 1
), dep AS (
  SELECT v.sg_uf, v.cd_municipio, v.nm_municipio, v.nr_zona,
         CAST(COALESCE(SUM(v.qt_votos), 0) AS BIGINT) AS total_votos_dep,
         CAST(COALESCE(SUM(v.qt_votos * COALESCE(reg.flag, 0)), 0) AS BIGINT) AS votos_em_mulheres
  FROM section_votes v LEFT JOIN reg ON v.sg_uf = reg.sg_uf AND v.nr_votavel = reg.nr_candidato
  WHERE v.source_file <> 'votacao_secao_2022_BR.csv' AND v.nr_turno = 1
    AND COALESCE(v.cd_cargo_pergunta, v.cd_cargo) = 6
    AND v.sg_uf IS NOT NULL AND v.cd_municipio IS NOT NULL AND v.nm_municipio IS NOT NULL
    AND v.nr_zona IS NOT NULL
  GROUP BY 1, 2, 3, 4
), run AS (
  SELECT sg_uf, cd_municipio, nm_municipio, nr_zona,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS a,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS b
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
    AND sg_uf IS NOT NULL AND cd_municipio IS NOT NULL AND nm_municipio IS NOT NULL
    AND nr_zona IS NOT NULL
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, CASE WHEN a + b > 0 THEN 100.0 * CAST(a AS DOUBLE) / CAST(a + b AS DOUBLE)
                 ELSE 0.0 END AS perc
  FROM run
)
SELECT r.sg_uf AS SG_UF, r.cd_municipio AS CD_MUNICIPIO, r.nm_municipio AS NM_MUNICIPIO,
       r.nr_zona AS NR_ZONA, r.a + r.b AS votos_validos, r.perc AS perc_lula,
       CASE WHEN r.perc > 50 THEN 1 ELSE 0 END AS grupo_lula,
       d.total_votos_dep, d.votos_em_mulheres,
       CASE WHEN d.total_votos_dep > 0
            THEN 100.0 * CAST(d.votos_em_mulheres AS DOUBLE) / CAST(d.total_votos_dep AS DOUBLE)
            ELSE 0.0 END AS perc_votos_mulheres
FROM r JOIN dep d USING (sg_uf, cd_municipio, nm_municipio, nr_zona)
