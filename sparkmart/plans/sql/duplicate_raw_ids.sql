-- Reference result of the duplicate raw ids job, for DuckDB over the landing tables.
WITH u AS (
  SELECT 'raw_customers' AS table_name, customer_id AS id_value, load_id, landed_at,
         to_json(struct_pack(customer_id, name, email, region, signup_date, landed_at, load_id)) AS whole
  FROM raw_customers WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'raw_transactions', transaction_id, load_id, landed_at,
         to_json(struct_pack(transaction_id, customer_id, amount, transaction_date, status, landed_at, load_id))
  FROM raw_transactions WHERE transaction_id IS NOT NULL
)
SELECT table_name, id_value, count(*) AS occurrences, count(DISTINCT load_id) AS loads,
       count(DISTINCT whole) AS distinct_rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM u GROUP BY 1, 2 HAVING count(*) > 1
