SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
       COALESCE(avg(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0.0) AS media_13,
       COALESCE(avg(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0.0) AS media_22
FROM section_votes
WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2 AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
GROUP BY 1, 2, 3
