WITH lines AS (
    SELECT DISTINCT source_file, line_no::BIGINT AS line_no, string_split(line[2:-2], '";"') AS fields
    FROM (FROM vote_file_lines UNION ALL BY NAME FROM standard_file_lines)
), headers AS (
    SELECT source_file, coalesce(max(fields) FILTER (line_no = 1), []) AS names FROM lines GROUP BY source_file
), needed AS (
    SELECT unnest(['NR_TURNO', 'CD_CARGO', 'CD_MUNICIPIO', 'NR_VOTAVEL', 'QT_VOTOS', 'SG_UF', 'NM_MUNICIPIO']) AS coluna
)
SELECT source_file, 1::BIGINT AS line_no, coluna, NULL::VARCHAR AS valor
FROM headers, needed WHERE NOT list_contains(names, coluna)
UNION ALL
SELECT source_file, line_no, coluna, fields[list_position(names, coluna)] AS valor
FROM lines JOIN headers USING (source_file), needed
WHERE line_no > 1 AND coluna NOT IN ('SG_UF', 'NM_MUNICIPIO') AND list_contains(names, coluna)
  AND NOT coalesce(regexp_full_match(valor, '-?[0-9]+'), false)
