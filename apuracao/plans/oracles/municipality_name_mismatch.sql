WITH n AS (SELECT DISTINCT sg_uf, cd_municipio, nm_municipio FROM section_votes WHERE source_file = 'votacao_secao_2022_BR.csv'),
e AS (SELECT DISTINCT sg_uf, cd_municipio, nm_municipio FROM section_votes WHERE source_file <> 'votacao_secao_2022_BR.csv')
SELECT n.sg_uf AS SG_UF, n.cd_municipio AS CD_MUNICIPIO, n.nm_municipio AS nm_nacional, e.nm_municipio AS nm_estadual
FROM n JOIN e ON n.sg_uf = e.sg_uf AND n.cd_municipio = e.cd_municipio
WHERE n.nm_municipio <> e.nm_municipio
