WITH x AS (
WITH a AS (
  SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nr_zona AS NR_ZONA, nr_secao AS NR_SECAO,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS votos_lula,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS votos_bolsonaro
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2 AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
  GROUP BY 1, 2, 3, 4
)
SELECT *, 100.0 * CAST(votos_lula AS DOUBLE) / CAST(NULLIF(votos_lula + votos_bolsonaro, 0) AS DOUBLE) AS perc_lula FROM a
), y AS (
WITH c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag,
         arg_max(nr_partido, pos) AS partido
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), a AS (
  SELECT v.sg_uf AS SG_UF, v.cd_municipio AS CD_MUNICIPIO, v.nr_zona AS NR_ZONA, v.nr_secao AS NR_SECAO,
         CAST(COALESCE(v.cd_cargo_pergunta, v.cd_cargo) AS TINYINT) AS CD_CARGO,
         CAST(COALESCE(SUM(qt_votos), 0) AS BIGINT) AS total_votos,
         CAST(COALESCE(SUM(CASE WHEN lk.flag = 1 THEN qt_votos END), 0) AS BIGINT) AS votos_mulheres
  FROM section_votes v LEFT JOIN lk ON v.sg_uf = lk.sg_uf AND COALESCE(v.cd_cargo_pergunta, v.cd_cargo) = lk.cd_cargo AND v.nr_votavel = lk.nr_candidato
  WHERE source_file <> 'votacao_secao_2022_BR.csv' AND v.nr_turno = 1 AND COALESCE(v.cd_cargo_pergunta, v.cd_cargo) IN (6, 7)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *, 100.0 * CAST(votos_mulheres AS DOUBLE) / CAST(NULLIF(total_votos, 0) AS DOUBLE) AS perc_votos_mulheres FROM a
), points AS (
    SELECT x.SG_UF AS uf, x.CD_MUNICIPIO AS town, perc_lula AS x, perc_votos_mulheres AS y
    FROM x JOIN y USING (SG_UF, CD_MUNICIPIO, NR_ZONA, NR_SECAO)
    WHERE CD_CARGO = 6 AND perc_lula IS NOT NULL AND perc_votos_mulheres IS NOT NULL
), grouped AS (
    SELECT 'nenhum' AS efeitos, '' AS g, * FROM points
    UNION ALL SELECT 'estado', uf, * FROM points
    UNION ALL SELECT 'municipio', uf || '/' || town, * FROM points
), centred AS (
    SELECT *, x - avg(x) OVER w AS u, y - avg(y) OVER w AS v FROM grouped WINDOW w AS (PARTITION BY efeitos, g)
), slopes AS (
    SELECT efeitos, count(*) AS n_secoes, count(DISTINCT g) AS n_grupos, sum(u * v) / sum(u * u) AS b, sum(u * u) AS uu
    FROM centred GROUP BY efeitos
), towns AS (
    SELECT efeitos, uf, town, sum(u * (v - b * u)) AS s FROM centred JOIN slopes USING (efeitos) GROUP BY ALL
)
SELECT efeitos, n_secoes, n_grupos, b AS coeficiente,
       sqrt(count(*) / (count(*) - 1) * sum(s * s)) / any_value(uu) AS erro_padrao
FROM slopes JOIN towns USING (efeitos) GROUP BY efeitos, n_secoes, n_grupos, b
