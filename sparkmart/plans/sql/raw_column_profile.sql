-- Reference result of the raw column profile job, for DuckDB over the landing tables.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') = '') AS blanks, count(DISTINCT customer_id) AS distinct_values,
       CAST(min(length(customer_id)) AS INT) AS min_length, CAST(max(length(customer_id)) AS INT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE name IS NOT NULL AND trim(name, ' ') = '') AS blanks, count(DISTINCT name) AS distinct_values,
       CAST(min(length(name)) AS INT) AS min_length, CAST(max(length(name)) AS INT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE email IS NOT NULL AND trim(email, ' ') = '') AS blanks, count(DISTINCT email) AS distinct_values,
       CAST(min(length(email)) AS INT) AS min_length, CAST(max(length(email)) AS INT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'region' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE region IS NULL) AS nulls, count(*) FILTER (WHERE region IS NOT NULL AND trim(region, ' ') = '') AS blanks, count(DISTINCT region) AS distinct_values,
       CAST(min(length(region)) AS INT) AS min_length, CAST(max(length(region)) AS INT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'signup_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE signup_date IS NULL) AS nulls, count(*) FILTER (WHERE signup_date IS NOT NULL AND trim(signup_date, ' ') = '') AS blanks, count(DISTINCT signup_date) AS distinct_values,
       CAST(min(length(signup_date)) AS INT) AS min_length, CAST(max(length(signup_date)) AS INT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'landed_at' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE landed_at IS NULL) AS nulls, 0 AS blanks, count(DISTINCT landed_at) AS distinct_values,
       CAST(min(NULL) AS INT) AS min_length, CAST(max(NULL) AS INT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'load_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE load_id IS NULL) AS nulls, 0 AS blanks, count(DISTINCT load_id) AS distinct_values,
       CAST(min(NULL) AS INT) AS min_length, CAST(max(NULL) AS INT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'raw_transactions' AS table_name, 'transaction_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE transaction_id IS NULL) AS nulls, count(*) FILTER (WHERE transaction_id IS NOT NULL AND trim(transaction_id, ' ') = '') AS blanks, count(DISTINCT transaction_id) AS distinct_values,
       CAST(min(length(transaction_id)) AS INT) AS min_length, CAST(max(length(transaction_id)) AS INT) AS max_length
FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') = '') AS blanks, count(DISTINCT customer_id) AS distinct_values,
       CAST(min(length(customer_id)) AS INT) AS min_length, CAST(max(length(customer_id)) AS INT) AS max_length
FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'amount' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE amount IS NULL) AS nulls, count(*) FILTER (WHERE amount IS NOT NULL AND trim(amount, ' ') = '') AS blanks, count(DISTINCT amount) AS distinct_values,
       CAST(min(length(amount)) AS INT) AS min_length, CAST(max(length(amount)) AS INT) AS max_length
FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'transaction_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE transaction_date IS NULL) AS nulls, count(*) FILTER (WHERE transaction_date IS NOT NULL AND trim(transaction_date, ' ') = '') AS blanks, count(DISTINCT transaction_date) AS distinct_values,
       CAST(min(length(transaction_date)) AS INT) AS min_length, CAST(max(length(transaction_date)) AS INT) AS max_length
FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'status' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE status IS NULL) AS nulls, count(*) FILTER (WHERE status IS NOT NULL AND trim(status, ' ') = '') AS blanks, count(DISTINCT status) AS distinct_values,
       CAST(min(length(status)) AS INT) AS min_length, CAST(max(length(status)) AS INT) AS max_length
FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'landed_at' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE landed_at IS NULL) AS nulls, 0 AS blanks, count(DISTINCT landed_at) AS distinct_values,
       CAST(min(NULL) AS INT) AS min_length, CAST(max(NULL) AS INT) AS max_length
FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'load_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE load_id IS NULL) AS nulls, 0 AS blanks, count(DISTINCT load_id) AS distinct_values,
       CAST(min(NULL) AS INT) AS min_length, CAST(max(NULL) AS INT) AS max_length
FROM raw_transactions
