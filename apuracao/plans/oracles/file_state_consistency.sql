SELECT source_file,
       regexp_replace(regexp_extract(source_file, '([^_]*)$', 1), '\.csv$', '') AS uf_arquivo,
       CAST(count(*) AS BIGINT) AS n_linhas,
       CAST(sum(CASE WHEN sg_uf IS DISTINCT FROM regexp_replace(regexp_extract(source_file, '([^_]*)$', 1), '\.csv$', '') THEN 1 ELSE 0 END) AS BIGINT) AS n_divergentes
FROM section_votes WHERE source_file <> 'votacao_secao_2022_BR.csv' GROUP BY 1, 2
