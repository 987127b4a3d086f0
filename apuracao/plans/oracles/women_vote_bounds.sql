WITH current_votes AS (
SELECT source_file, nr_turno AS NR_TURNO, office AS CD_CARGO, sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO,
       nm_municipio AS NM_MUNICIPIO, nr_zona AS NR_ZONA, nr_secao AS NR_SECAO, nr_votavel AS NR_VOTAVEL,
       qt_votos AS QT_VOTOS, dt_geracao AS DT_GERACAO
FROM (SELECT *, coalesce(cd_cargo_pergunta, cd_cargo) AS office FROM section_votes)
QUALIFY row_number() OVER (
    PARTITION BY source_file, nr_turno, office, sg_uf, cd_municipio, nr_zona, nr_secao, nr_votavel
    ORDER BY qt_votos IS NULL, dt_geracao DESC, qt_votos DESC, nm_municipio) = 1
), c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag,
         arg_max(nr_partido, pos) AS partido
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), sections AS (
  SELECT v.SG_UF, SUM(coalesce(QT_VOTOS, 0)) FILTER (v.CD_CARGO = 1) AS president,
         SUM(coalesce(QT_VOTOS, 0)) FILTER (v.CD_CARGO = 6) AS deputy,
         coalesce(SUM(QT_VOTOS) FILTER (v.CD_CARGO = 1 AND NR_VOTAVEL = 13), 0) AS a,
         coalesce(SUM(QT_VOTOS) FILTER (v.CD_CARGO = 1 AND NR_VOTAVEL = 22), 0) AS b,
         coalesce(SUM(QT_VOTOS) FILTER (v.CD_CARGO = 6 AND flag = 1), 0) AS w
  FROM current_votes v LEFT JOIN lk ON lk.cd_cargo = 6 AND lk.sg_uf = v.SG_UF AND nr_candidato = NR_VOTAVEL
  WHERE NR_TURNO = 1 GROUP BY v.SG_UF, CD_MUNICIPIO, NR_ZONA, NR_SECAO
), voters AS (
  SELECT *, 13 AS NR_PRESIDENTE, a AS votes FROM sections WHERE president IS NOT NULL AND deputy IS NOT NULL
  UNION ALL SELECT *, 22, b FROM sections WHERE president IS NOT NULL AND deputy IS NOT NULL
), limits AS (
  SELECT SG_UF, NR_PRESIDENTE, SUM(votes)::BIGINT AS votos,
         SUM(greatest(0, votes + w - greatest(president, deputy)))::BIGINT AS mulheres_min,
         SUM(least(votes, w))::BIGINT AS mulheres_max FROM voters GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * mulheres_min / nullif(votos, 0) AS perc_min,
       100.0::DOUBLE * mulheres_max / nullif(votos, 0) AS perc_max FROM limits
