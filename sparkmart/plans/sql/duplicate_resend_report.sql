-- Reference result of the duplicate resend report job, for DuckDB over the landing tables.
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
w AS (
  SELECT * FROM clean_t WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC NULLS LAST,
      transaction_date DESC NULLS LAST, amount_clean DESC NULLS LAST, status DESC NULLS LAST,
      customer_id DESC NULLS LAST, amount_invalid_raw DESC NULLS LAST) = 1
)
SELECT c.transaction_id, count(*) AS raw_rows, count(DISTINCT c.load_id) AS loads,
       count(DISTINCT to_json(struct_pack(c.customer_id, c.amount_clean, c.transaction_date, c.status))) > 1 AS changed,
       min(c.landed_at) AS first_landed_at, max(c.landed_at) AS last_landed_at, any_value(w.status) AS final_status
FROM clean_t c JOIN w USING (transaction_id)
WHERE c.transaction_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
