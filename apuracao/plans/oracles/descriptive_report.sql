WITH pres AS (
  SELECT sg_uf AS SG_UF, cd_municipio AS CD_MUNICIPIO, nm_municipio AS NM_MUNICIPIO,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 13 THEN qt_votos END), 0) AS BIGINT) AS votos_lula,
         CAST(COALESCE(SUM(CASE WHEN nr_votavel = 22 THEN qt_votos END), 0) AS BIGINT) AS votos_bolsonaro
  FROM section_votes
  WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
    AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1
  GROUP BY 1, 2, 3
), c AS (
  SELECT *, row_number() OVER () AS pos FROM candidates
), lk AS (
  SELECT cd_cargo, sg_uf, nr_candidato,
         arg_max(CASE WHEN regexp_replace(ds_genero, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'FEMININO' THEN 1 ELSE 0 END, pos) AS flag
  FROM c WHERE nr_turno = 1 AND cd_cargo IN (6, 7) GROUP BY 1, 2, 3
), dv AS (
  SELECT sg_uf, cd_municipio, COALESCE(cd_cargo_pergunta, cd_cargo) AS office, nr_votavel, qt_votos
  FROM section_votes
  WHERE source_file <> 'votacao_secao_2022_BR.csv' AND nr_turno = 1
    AND COALESCE(cd_cargo_pergunta, cd_cargo) IN (6, 7)
), dep AS (
  SELECT dv.sg_uf AS SG_UF, dv.cd_municipio AS CD_MUNICIPIO,
         COALESCE(SUM(CASE WHEN office = 6 THEN qt_votos END), 0) AS tf,
         COALESCE(SUM(CASE WHEN office = 6 AND lk.flag = 1 THEN qt_votos END), 0) AS wf,
         COALESCE(SUM(CASE WHEN office = 7 THEN qt_votos END), 0) AS te,
         COALESCE(SUM(CASE WHEN office = 7 AND lk.flag = 1 THEN qt_votos END), 0) AS we
  FROM dv LEFT JOIN lk ON dv.sg_uf = lk.sg_uf AND dv.office = lk.cd_cargo AND dv.nr_votavel = lk.nr_candidato
  GROUP BY 1, 2
), mt AS (
  SELECT p.SG_UF, p.CD_MUNICIPIO, p.NM_MUNICIPIO,
         CAST(COALESCE(tf, 0) + COALESCE(te, 0) AS BIGINT) AS num_eleitores,
         round_even(100.0 * CAST(votos_lula AS DOUBLE) / CAST(NULLIF(votos_lula + votos_bolsonaro, 0) AS DOUBLE) * 100, 0) / 100 AS perc_lula,
         round_even(CASE WHEN COALESCE(tf,0) > 0 THEN 100.0 * CAST(COALESCE(wf,0) AS DOUBLE) / CAST(COALESCE(tf,0) AS DOUBLE) ELSE 0.0 END * 100, 0) / 100 AS perc_votos_mulheres_fed,
         round_even(CASE WHEN COALESCE(te,0) > 0 THEN 100.0 * CAST(COALESCE(we,0) AS DOUBLE) / CAST(COALESCE(te,0) AS DOUBLE) ELSE 0.0 END * 100, 0) / 100 AS perc_votos_mulheres_est,
         round_even(CASE WHEN COALESCE(tf,0)+COALESCE(te,0) > 0 THEN 100.0 * CAST(COALESCE(wf,0)+COALESCE(we,0) AS DOUBLE) / CAST(COALESCE(tf,0)+COALESCE(te,0) AS DOUBLE) ELSE 0.0 END * 100, 0) / 100 AS perc_votos_mulheres_total
  FROM pres p LEFT JOIN dep d ON p.SG_UF = d.SG_UF AND p.CD_MUNICIPIO = d.CD_MUNICIPIO
), mtg AS (
  SELECT *, CASE WHEN perc_lula < 50 THEN 'menos_50_lula' ELSE 'mais_50_lula' END AS grupo_lula FROM mt
)
SELECT grupo_lula, CAST(row_number() OVER (PARTITION BY grupo_lula ORDER BY perc_votos_mulheres_total DESC,
         SG_UF, CD_MUNICIPIO, NM_MUNICIPIO) AS INTEGER) AS posicao,
       SG_UF, CD_MUNICIPIO, NM_MUNICIPIO, num_eleitores, perc_lula, perc_votos_mulheres_fed,
       perc_votos_mulheres_est, perc_votos_mulheres_total
FROM mtg
