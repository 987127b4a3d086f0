WITH current_votes AS (
SELECT source_file, nr_turno AS NR_TURNO, office AS CD_CARGO, sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO,
       nm_municipio AS NM_MUNICIPIO, nr_zona AS NR_ZONA, nr_secao AS NR_SECAO, nr_votavel AS NR_VOTAVEL,
       qt_votos AS QT_VOTOS, dt_geracao AS DT_GERACAO
FROM (SELECT *, coalesce(cd_cargo_pergunta, cd_cargo) AS office FROM section_votes)
QUALIFY row_number() OVER (
    PARTITION BY source_file, nr_turno, office, sg_uf, cd_municipio, nr_zona, nr_secao, nr_votavel
    ORDER BY qt_votos IS NULL, dt_geracao DESC, qt_votos DESC, nm_municipio) = 1
), c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag,
         arg_max(ds_situacao_candidatura, pos) AS situation
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), votes AS (
  SELECT SG_UF, NR_VOTAVEL AS number, left(NR_VOTAVEL::VARCHAR, 2)::INT AS party, SUM(coalesce(QT_VOTOS, 0))::BIGINT AS v
  FROM current_votes WHERE NR_TURNO = 1 AND CD_CARGO = 6 GROUP BY ALL
), seats AS (
  SELECT * FROM (VALUES ('SP', 70), ('MG', 53), ('RJ', 46), ('BA', 39), ('RS', 31), ('PR', 30), ('PE', 25), ('CE', 22),
    ('MA', 18), ('GO', 17), ('PA', 17), ('SC', 16), ('PB', 12), ('ES', 10), ('PI', 10), ('AL', 9)) t(SG_UF, n)
), places AS (
  SELECT lk.sg_uf AS SG_UF, nr_candidato AS NR_CANDIDATO, left(nr_candidato::VARCHAR, 2)::INT AS NR_PARTIDO,
         coalesce(v, 0) AS qt_votos, flag AS eh_mulher,
         row_number() OVER (PARTITION BY lk.sg_uf, left(nr_candidato::VARCHAR, 2) ORDER BY coalesce(v, 0) DESC, nr_candidato) AS k
  FROM lk LEFT JOIN votes ON votes.SG_UF = lk.sg_uf AND number = nr_candidato
  WHERE cd_cargo = 6 AND situation = 'APTO'
), averages AS (
  SELECT p.*, t.v AS pv FROM places p
  JOIN (SELECT SG_UF, party, SUM(v)::HUGEINT AS v FROM votes GROUP BY ALL) t ON t.SG_UF = p.SG_UF AND party = NR_PARTIDO
  WHERE t.v > 0
)
SELECT SG_UF, NR_CANDIDATO, NR_PARTIDO, qt_votos, eh_mulher FROM averages x
WHERE (SELECT count(*) FROM averages y WHERE y.SG_UF = x.SG_UF AND (
         y.pv * x.k > x.pv * y.k OR y.pv * x.k = x.pv * y.k AND (y.pv > x.pv OR y.pv = x.pv AND y.NR_PARTIDO < x.NR_PARTIDO)))
      < coalesce((SELECT n FROM seats WHERE seats.SG_UF = x.SG_UF), 8)
