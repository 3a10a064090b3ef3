-- Reference result of the customer lifetime summary job, for DuckDB over the landing tables.
WITH clean_t AS (
  SELECT CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[0-9]+') THEN TRY_CAST(trim(transaction_id, ' ') AS BIGINT) END AS transaction_id,
         CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount_clean,
         CASE WHEN amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END) IS NULL THEN amount END AS amount_invalid_raw,
         CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS transaction_date,
         upper(nullif(trim(status, ' '), '')) AS status,
         coalesce(upper(nullif(trim(status, ' '), '')) IN ('SUCCESS', 'COMPLETED', 'PAID'), false) AS is_success,
         TIMESTAMP '2025-01-01 00:00:00' AS ingestion_ts,
         landed_at, load_id
  FROM raw_transactions
),
stg_t AS (
  SELECT * FROM clean_t
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC NULLS LAST,
      transaction_date DESC NULLS LAST, amount_clean DESC NULLS LAST, status DESC NULLS LAST,
      customer_id DESC NULLS LAST, amount_invalid_raw DESC NULLS LAST) = 1
),
fact AS (
  SELECT transaction_id, customer_id, amount_clean AS amount, transaction_date, status, is_success, ingestion_ts
  FROM stg_t
), stg_c AS (
  SELECT CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
         trim(name, ' ') AS full_name,
         split_part(trim(name, ' '), ' ', 1) AS first_name,
         CASE WHEN strpos(trim(name, ' '), ' ') > 0
              THEN substr(trim(name, ' '), strpos(trim(name, ' '), ' ') + 1) END AS last_name,
         lower(nullif(trim(email, ' '), '')) AS email,
         nullif(trim(region, ' '), '') AS region,
         CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?', 's')
              THEN TRY_CAST(substr(trim(signup_date, ' '), 1, 10) AS DATE) END AS signup_date,
         TIMESTAMP '2025-01-01 00:00:00' AS ingestion_ts,
         landed_at
  FROM raw_customers
),
dim AS (
  SELECT customer_id, md5(CAST(customer_id AS VARCHAR)) AS customer_sk, first_name, last_name, email, region,
         signup_date, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
  FROM stg_c
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
      coalesce(CAST(signup_date AS TIMESTAMP), TIMESTAMP '2025-01-01 00:00:00') DESC, landed_at DESC NULLS LAST, email DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, region DESC NULLS LAST, full_name DESC NULLS LAST) = 1
)
SELECT f.customer_id, count(*) AS transactions, count(*) FILTER (WHERE f.is_success) AS successful,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.is_success), 0) AS DECIMAL(28,2)) AS success_amount,
       min(f.transaction_date) AS first_date, max(f.transaction_date) AS last_date,
       count(DISTINCT f.transaction_date) AS active_days,
       bool_or(d.customer_id IS NOT NULL) AS in_dimension
FROM fact f LEFT JOIN dim d ON f.customer_id = d.customer_id
WHERE f.customer_id IS NOT NULL
GROUP BY 1
