WITH current_votes AS (
SELECT source_file, nr_turno AS NR_TURNO, office AS CD_CARGO, sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO,
       nm_municipio AS NM_MUNICIPIO, nr_zona AS NR_ZONA, nr_secao AS NR_SECAO, nr_votavel AS NR_VOTAVEL,
       qt_votos AS QT_VOTOS, dt_geracao AS DT_GERACAO
FROM (SELECT *, coalesce(cd_cargo_pergunta, cd_cargo) AS office FROM section_votes)
QUALIFY row_number() OVER (
    PARTITION BY source_file, nr_turno, office, sg_uf, cd_municipio, nr_zona, nr_secao, nr_votavel
    ORDER BY qt_votos IS NULL, dt_geracao DESC, qt_votos DESC, nm_municipio) = 1
), sections AS (
    SELECT SG_UF, CD_MUNICIPIO, NR_ZONA, NR_SECAO,
           sum(coalesce(QT_VOTOS, 0)) FILTER (CD_CARGO = 1)::BIGINT AS presidente,
           sum(coalesce(QT_VOTOS, 0)) FILTER (CD_CARGO = 3)::BIGINT AS governador,
           sum(coalesce(QT_VOTOS, 0)) FILTER (CD_CARGO = 5)::BIGINT AS senador,
           sum(coalesce(QT_VOTOS, 0)) FILTER (CD_CARGO = 6)::BIGINT AS dep_federal,
           sum(coalesce(QT_VOTOS, 0)) FILTER (CD_CARGO IN (7, 8))::BIGINT AS dep_estadual
    FROM current_votes WHERE NR_TURNO = 1 AND SG_UF <> 'ZZ' GROUP BY ALL)
SELECT *, greatest(presidente, governador, senador, dep_federal, dep_estadual)
          - least(presidente, governador, senador, dep_federal, dep_estadual) AS diferenca
FROM sections
WHERE coalesce(presidente, governador, senador, dep_federal, dep_estadual) IS NOT NULL
  AND NOT coalesce(presidente = governador AND governador = senador AND senador = dep_federal
                   AND dep_federal = dep_estadual, false)
