SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO, nr_votavel AS NR_VOTAVEL,
       CAST(COALESCE(sum(qt_votos), 0) AS BIGINT) AS QT_VOTOS
FROM section_votes WHERE source_file <> 'votacao_secao_2022_BR.csv' AND nr_turno = 1 AND COALESCE(cd_cargo_pergunta, cd_cargo) = 6
GROUP BY 1, 2, 3, 4
