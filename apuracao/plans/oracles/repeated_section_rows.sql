WITH r AS (
  SELECT source_file, nr_turno AS NR_TURNO, COALESCE(cd_cargo_pergunta, cd_cargo) AS CD_CARGO,
         sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nr_zona AS NR_ZONA, nr_secao AS NR_SECAO,
         nr_votavel AS NR_VOTAVEL, dt_geracao, qt_votos
  FROM section_votes
), g AS (
  SELECT source_file, NR_TURNO, CD_CARGO, SG_UF, CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_VOTAVEL,
         count(*) AS n_linhas, count(DISTINCT qt_votos) AS n_valores,
         COALESCE(sum(qt_votos), 0) AS qt_soma, max(dt_geracao) AS last_t
  FROM r GROUP BY ALL HAVING count(*) > 1
), l AS (
  SELECT g.*, (SELECT CASE WHEN count(DISTINCT COALESCE(CAST(r.qt_votos AS VARCHAR), 'null')) = 1
                          THEN max(r.qt_votos) END
               FROM r
               WHERE r.source_file = g.source_file AND r.NR_TURNO = g.NR_TURNO
                 AND r.CD_CARGO IS NOT DISTINCT FROM g.CD_CARGO AND r.SG_UF = g.SG_UF
                 AND r.CD_MUNICIPIO = g.CD_MUNICIPIO AND r.NR_ZONA = g.NR_ZONA
                 AND r.NR_SECAO = g.NR_SECAO AND r.NR_VOTAVEL = g.NR_VOTAVEL
                 AND r.dt_geracao = g.last_t) AS qt_ultimo
  FROM g
)
SELECT source_file, CAST(NR_TURNO AS TINYINT) AS NR_TURNO, CAST(CD_CARGO AS TINYINT) AS CD_CARGO,
       SG_UF, CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_VOTAVEL, CAST(n_linhas AS BIGINT) AS n_linhas,
       CAST(n_valores AS BIGINT) AS n_valores, CAST(qt_soma AS BIGINT) AS qt_soma,
       CAST(qt_ultimo AS INTEGER) AS qt_ultimo
FROM l
