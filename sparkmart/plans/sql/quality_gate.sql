-- Reference result of the quality gate job, for DuckDB over the landing tables.
WITH s AS (
  SELECT *, coalesce(exit_code = 0 OR (stage = 'scan' AND exit_code = 2), false) AS ok FROM run_steps
)
SELECT run_id, stage, count(*) FILTER (WHERE ok) AS passed, count(*) AS total,
       bool_and(bool_and(ok OR coalesce(check_type = 'freshness', false))) OVER (PARTITION BY run_id) AS run_ok
FROM s GROUP BY run_id, stage
