SELECT source_file, nr_turno AS NR_TURNO, CAST(COALESCE(cd_cargo_pergunta, cd_cargo) AS TINYINT) AS CD_CARGO,
       CAST(count(*) AS BIGINT) AS n_linhas, CAST(COALESCE(sum(qt_votos), 0) AS BIGINT) AS qt_votos_total,
       CAST(count(*) - count(qt_votos) AS BIGINT) AS n_votos_nulos
FROM section_votes GROUP BY 1, 2, 3
