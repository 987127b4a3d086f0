SELECT source_file, nr_turno AS NR_TURNO, office AS CD_CARGO, sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO,
       nm_municipio AS NM_MUNICIPIO, nr_zona AS NR_ZONA, nr_secao AS NR_SECAO, nr_votavel AS NR_VOTAVEL,
       qt_votos AS QT_VOTOS, dt_geracao::TIMESTAMP AS DT_GERACAO
FROM (SELECT *, coalesce(cd_cargo_pergunta, cd_cargo) AS office FROM section_votes)
QUALIFY row_number() OVER (
    PARTITION BY source_file, nr_turno, office, sg_uf, cd_municipio, nr_zona, nr_secao, nr_votavel
    ORDER BY qt_votos IS NULL, dt_geracao DESC, qt_votos DESC, nm_municipio) = 1
