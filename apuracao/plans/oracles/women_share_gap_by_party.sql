WITH compared AS (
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
)
SELECT * FROM ct
), registry AS (
    SELECT sg_uf, nr_candidato, last(nr_partido ORDER BY n) AS party, last(coalesce(trim(ds_genero), '') = 'FEMININO' ORDER BY n) AS woman
    FROM (SELECT *, row_number() OVER () AS n FROM candidates) WHERE nr_turno = 1 AND cd_cargo = 6 GROUP BY ALL
), parties AS (
    SELECT party AS NR_PARTIDO, coalesce(sum(qt_votos) FILTER (grupo_lula = 1), 0)::BIGINT AS votos_1,
           coalesce(sum(qt_votos) FILTER (grupo_lula = 0), 0)::BIGINT AS votos_0,
           100.0 * coalesce(sum(qt_votos) FILTER (grupo_lula = 1 AND woman), 0) / nullif(votos_1, 0) AS s1,
           100.0 * coalesce(sum(qt_votos) FILTER (grupo_lula = 0 AND woman), 0) / nullif(votos_0, 0) AS s0
    FROM section_votes v
    JOIN compared c ON v.sg_uf = c.SG_UF AND v.cd_municipio = c.CD_MUNICIPIO AND v.nm_municipio = c.NM_MUNICIPIO
    JOIN registry r ON r.sg_uf = v.sg_uf AND r.nr_candidato = v.nr_votavel
    WHERE v.nr_turno = 1 AND coalesce(cd_cargo_pergunta, cd_cargo) = 6 AND source_file <> 'votacao_secao_2022_BR.csv'
    GROUP BY party
), weighted AS (
    SELECT *, votos_1 / nullif(sum(votos_1) OVER (), 0) AS w1, votos_0 / nullif(sum(votos_0) OVER (), 0) AS w0
    FROM parties WHERE votos_1 + votos_0 > 0
)
SELECT NR_PARTIDO, votos_1, votos_0, s1 AS perc_mulheres_1, s0 AS perc_mulheres_0,
       (w1 - w0) * (coalesce(s1, s0) + coalesce(s0, s1)) / 2 AS efeito_composicao,
       (coalesce(s1, s0) - coalesce(s0, s1)) * (w1 + w0) / 2 AS efeito_preferencia
FROM weighted
