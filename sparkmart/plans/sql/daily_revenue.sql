-- Reference result of the daily revenue job, for DuckDB over the landing tables.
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
)
SELECT transaction_date, count(*) AS transactions, count(*) FILTER (WHERE is_success) AS successful,
       CAST(coalesce(sum(amount) FILTER (WHERE is_success), 0) AS DECIMAL(28,2)) AS success_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'REFUND'), 0) AS DECIMAL(28,2)) AS refund_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM fact WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
