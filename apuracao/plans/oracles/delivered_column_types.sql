WITH lines AS (
    SELECT source_file, line_no, line,
           string_split(regexp_replace(regexp_replace(line, '^"', ''), '"$', ''), '";"') AS fields
    FROM (SELECT source_file, line_no, line FROM vote_file_lines
          UNION ALL SELECT source_file, line_no, line FROM standard_file_lines)
), headers AS (
    SELECT source_file, unnest(fields) AS coluna, unnest(range(1, len(fields) + 1)) AS posicao
    FROM lines WHERE line_no = 1
), vals AS (
    SELECT h.source_file, h.posicao, l.fields[h.posicao] AS v
    FROM headers h JOIN lines l ON l.source_file = h.source_file AND l.line_no > 1 AND l.line <> ''
), marked AS (
    SELECT source_file, posicao, CASE WHEN v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE v END AS v
    FROM vals
), typed AS (
    SELECT source_file, posicao, count(v) AS n_valores, count(*) - count(v) AS n_ausentes,
           bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) AS whole,
           bool_and(regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS number
    FROM marked GROUP BY ALL
)
SELECT h.source_file, CAST(h.posicao AS INTEGER) AS posicao, h.coluna,
       CASE WHEN coalesce(n_valores, 0) = 0 THEN NULL WHEN whole THEN 'bigint' WHEN number THEN 'double' ELSE 'string' END AS tipo,
       coalesce(n_valores, 0) AS n_valores, coalesce(n_ausentes, 0) AS n_ausentes
FROM headers h LEFT JOIN typed t ON t.source_file = h.source_file AND t.posicao = h.posicao
