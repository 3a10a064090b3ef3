-- Reference result of the monthly closings, for DuckDB over the landing tables.
WITH clean_t AS (
  SELECT CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[0-9]+') THEN TRY_CAST(trim(transaction_id, ' ') AS BIGINT) END AS transaction_id,
         CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount_clean,
         CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS transaction_date,
         upper(nullif(trim(status, ' '), '')) AS status, amount, landed_at
  FROM raw_transactions
),
closings AS (
  SELECT DISTINCT (date_trunc('month', landed_at) + INTERVAL 1 MONTH)::DATE AS closing FROM raw_transactions WHERE landed_at IS NOT NULL
),
staged AS (
  SELECT closing, date_trunc('month', transaction_date)::DATE AS month, amount_clean,
         coalesce(status IN ('SUCCESS', 'COMPLETED', 'PAID'), false) AS is_success
  FROM closings JOIN clean_t ON landed_at < closing
  QUALIFY row_number() OVER (PARTITION BY closing, transaction_id ORDER BY landed_at DESC NULLS LAST,
      transaction_date DESC NULLS LAST, amount_clean DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST,
      CASE WHEN amount_clean IS NULL THEN amount END DESC NULLS LAST) = 1
),
held AS (
  SELECT closing, month, count(*) AS transactions, coalesce(sum(amount_clean) FILTER (is_success), 0) AS success_amount
  FROM staged WHERE month IS NOT NULL GROUP BY 1, 2
),
seen AS (SELECT month, min(closing) AS first_closing FROM held GROUP BY 1)
SELECT closing, month, coalesce(transactions, 0) AS transactions, coalesce(success_amount, 0)::DECIMAL(28,2) AS success_amount,
       (coalesce(success_amount, 0) - lag(coalesce(success_amount, 0)) OVER (PARTITION BY month ORDER BY closing))::DECIMAL(28,2)
           AS restated_amount
FROM closings JOIN seen ON closing >= first_closing AND month < closing LEFT JOIN held USING (closing, month)
