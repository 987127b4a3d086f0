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
