-- Reference result of the heavy hitter customers job, for DuckDB over the landing tables.
WITH c AS (SELECT CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id FROM raw_transactions),
n AS (SELECT count(*) AS total FROM c)
SELECT customer_id, count(*) AS est_rows, count(*) / any_value(n.total) AS share
FROM c, n WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 0.01 * any_value(n.total)
