-- Reference result of the source row tests job, for DuckDB over the landing tables.
WITH t AS (
  SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS test_name,
         (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) AS failures
  UNION ALL SELECT 'raw_customers', 'email', 'not_null', (SELECT count(*) FROM raw_customers WHERE email IS NULL)
  UNION ALL SELECT 'raw_customers', 'customer_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'raw_transactions', 'transaction_id', 'not_null',
         (SELECT count(*) FROM raw_transactions WHERE transaction_id IS NULL)
  UNION ALL SELECT 'raw_transactions', 'transaction_id', 'unique',
         (SELECT count(*) FROM (SELECT transaction_id FROM raw_transactions WHERE transaction_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'raw_transactions', 'customer_id', 'not_null',
         (SELECT count(*) FROM raw_transactions WHERE customer_id IS NULL)
  UNION ALL SELECT 'raw_transactions', 'transaction_date', 'not_null',
         (SELECT count(*) FROM raw_transactions WHERE transaction_date IS NULL)
)
SELECT *, CASE WHEN failures > 0 THEN 'FAILED' ELSE 'PASSED' END AS status FROM t
