SELECT source_file, date_trunc('hour', timezone('UTC', dt_geracao)) AS inicio_janela, CAST(count(*) AS BIGINT) AS n_linhas,
       CAST(COALESCE(sum(qt_votos), 0) AS BIGINT) AS qt_votos
FROM section_votes GROUP BY 1, 2
