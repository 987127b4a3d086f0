WITH runoff AS (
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
), totals AS (
WITH c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag,
         arg_max(nr_partido, pos) AS partido
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), t AS (
  SELECT CAST(COALESCE(cd_cargo_pergunta, cd_cargo) AS TINYINT) AS off, sg_uf, nr_votavel, COALESCE(SUM(qt_votos), 0) AS qt,
         count(DISTINCT CASE WHEN qt_votos > 0 THEN cd_municipio END) AS nm
  FROM section_votes WHERE source_file <> 'votacao_secao_2022_BR.csv' AND nr_turno = 1 AND COALESCE(cd_cargo_pergunta, cd_cargo) IN (6, 7) GROUP BY 1, 2, 3
), d AS (
  SELECT lk.cd_cargo AS CD_CARGO, lk.sg_uf AS SG_UF, lk.nr_candidato AS NR_CANDIDATO,
         CAST(COALESCE(t.qt, 0) AS BIGINT) AS qt_votos, CAST(COALESCE(t.nm, 0) AS BIGINT) AS n_municipios,
         CAST(lk.flag AS INTEGER) AS eh_mulher, lk.partido
  FROM lk LEFT JOIN t ON lk.cd_cargo = t.off AND lk.sg_uf = t.sg_uf AND lk.nr_candidato = t.nr_votavel
)
SELECT CD_CARGO, SG_UF, NR_CANDIDATO, qt_votos, n_municipios, eh_mulher FROM d
), towns AS (
    SELECT SG_UF, CD_MUNICIPIO, 100.0 * sum(votos_lula) / nullif(sum(votos_lula) + sum(votos_bolsonaro), 0) AS p
    FROM runoff GROUP BY ALL
), votes AS (
    SELECT coalesce(cd_cargo_pergunta, cd_cargo) AS CD_CARGO, sg_uf AS SG_UF, nr_votavel AS NR_CANDIDATO,
           cd_municipio AS CD_MUNICIPIO, coalesce(sum(qt_votos), 0)::DOUBLE AS v
    FROM section_votes WHERE nr_turno = 1 AND source_file <> 'votacao_secao_2022_BR.csv' GROUP BY ALL
)
SELECT t.CD_CARGO, t.SG_UF, t.NR_CANDIDATO, t.eh_mulher, t.qt_votos,
       sum(v * p) / nullif(sum(v) FILTER (p IS NOT NULL), 0) AS perc_lula_eleitorado,
       100 * coalesce(sum(v) FILTER (p > 50), 0) / nullif(sum(v) FILTER (p IS NOT NULL), 0) AS perc_votos_maioria_lula,
       sum(v) * sum(v) / sum(v * v) AS municipios_efetivos
FROM totals t JOIN votes USING (CD_CARGO, SG_UF, NR_CANDIDATO) LEFT JOIN towns USING (SG_UF, CD_MUNICIPIO)
WHERE t.qt_votos > 0 GROUP BY ALL
