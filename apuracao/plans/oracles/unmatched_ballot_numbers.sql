SELECT v.sg_uf AS SG_UF, CAST(COALESCE(v.cd_cargo_pergunta, v.cd_cargo) AS TINYINT) AS CD_CARGO, v.nr_votavel AS NR_VOTAVEL,
       CAST(count(*) AS BIGINT) AS n_linhas, CAST(COALESCE(sum(v.qt_votos), 0) AS BIGINT) AS qt_votos
FROM section_votes v
WHERE v.source_file <> 'votacao_secao_2022_BR.csv' AND v.nr_turno = 1 AND COALESCE(v.cd_cargo_pergunta, v.cd_cargo) IN (6, 7)
  AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.nr_turno = 1 AND c.cd_cargo = COALESCE(v.cd_cargo_pergunta, v.cd_cargo)
                  AND c.sg_uf = v.sg_uf AND c.nr_candidato = v.nr_votavel)
GROUP BY 1, 2, 3
