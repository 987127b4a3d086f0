WITH r AS (
  SELECT *, qt_votos IS NULL AS f1, cd_cargo IS NULL AND cd_cargo_pergunta IS NULL AS f2,
         cd_cargo IS NOT NULL AND cd_cargo_pergunta IS NOT NULL AND cd_cargo <> cd_cargo_pergunta AS f3,
         CASE WHEN source_file = 'votacao_secao_2022_BR.csv' THEN COALESCE(cd_cargo_pergunta, cd_cargo) IS NULL OR COALESCE(cd_cargo_pergunta, cd_cargo) <> 1
              ELSE COALESCE(COALESCE(cd_cargo_pergunta, cd_cargo) = 1, false) END AS f4
  FROM section_votes
), d AS (
  SELECT source_file, count(*) - count(DISTINCT (source_file, dt_geracao, ano_eleicao, nr_turno, cd_cargo,
         cd_cargo_pergunta, sg_uf, cd_municipio, nm_municipio, nr_zona, nr_secao, nr_votavel, nm_votavel, qt_votos)) AS rep
  FROM section_votes GROUP BY 1
)
SELECT r.source_file, CAST(count(*) AS BIGINT) AS n_linhas,
       CAST(sum(f1::INT) AS BIGINT) AS n_sem_votos, CAST(sum(f2::INT) AS BIGINT) AS n_sem_cargo,
       CAST(sum(f3::INT) AS BIGINT) AS n_cargo_divergente, CAST(sum(f4::INT) AS BIGINT) AS n_cargo_fora,
       CAST(any_value(d.rep) AS BIGINT) AS n_repetidas,
       CAST(sum((f1 OR f2 OR f3 OR f4)::INT) AS BIGINT) AS n_invalidas
FROM r JOIN d ON r.source_file = d.source_file GROUP BY 1
