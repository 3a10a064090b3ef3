-- Reference result of the source format catalog, for DuckDB over the landing tables.
WITH cells AS (
  SELECT 'raw_customers' AS table_name, landed_at, unnest([
      struct_pack(column_name := 'customer_id', value := customer_id,
                  readable := regexp_full_match(trim(customer_id, ' '), '[0-9]+') AND TRY_CAST(trim(customer_id, ' ') AS BIGINT) IS NOT NULL),
      struct_pack(column_name := 'signup_date', value := signup_date,
                  readable := regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T](.|\n)*)?')
                              AND TRY_CAST(left(trim(signup_date, ' '), 10) AS DATE) IS NOT NULL)]) AS c
  FROM raw_customers
  UNION ALL
  SELECT 'raw_transactions', landed_at, unnest([
      struct_pack(column_name := 'transaction_id', value := transaction_id,
                  readable := regexp_full_match(trim(transaction_id, ' '), '[0-9]+') AND TRY_CAST(trim(transaction_id, ' ') AS BIGINT) IS NOT NULL),
      struct_pack(column_name := 'customer_id', value := customer_id,
                  readable := regexp_full_match(trim(customer_id, ' '), '[0-9]+') AND TRY_CAST(trim(customer_id, ' ') AS BIGINT) IS NOT NULL),
      struct_pack(column_name := 'amount', value := amount,
                  readable := regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) IS NOT NULL),
      struct_pack(column_name := 'transaction_date', value := transaction_date,
                  readable := regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND TRY_CAST(trim(transaction_date, ' ') AS DATE) IS NOT NULL)]) AS c
  FROM raw_transactions
)
SELECT table_name, c.column_name, regexp_replace(regexp_replace(c.value, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS format,
       count(*) AS rows, count(*) FILTER (c.readable) AS readable, min(landed_at)::DATE AS first_landed, max(landed_at)::DATE AS last_landed
FROM cells WHERE c.value IS NOT NULL GROUP BY 1, 2, 3
