-- Reference result of the step duration stats job, for DuckDB over the landing tables.
SELECT stage, step, count(*) AS runs,
       count(*) FILTER (WHERE exit_code IS NOT NULL AND exit_code <> 0) AS failed,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM run_steps GROUP BY 1, 2
