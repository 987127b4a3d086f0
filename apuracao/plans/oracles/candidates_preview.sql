SELECT * EXCLUDE (pos) FROM (SELECT *, row_number() OVER () AS pos FROM candidates) ORDER BY pos LIMIT 10
