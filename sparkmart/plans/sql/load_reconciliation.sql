-- Reference result of the load reconciliation job, for DuckDB over the landing tables.
WITH c AS (
  SELECT load_id, min(CAST(landed_at AS DATE)) AS d, count(*) AS customer_rows,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END) IS NULL) AS null_customer_ids
  FROM raw_customers GROUP BY 1
), t AS (
  SELECT load_id, min(CAST(landed_at AS DATE)) AS d, count(*) AS transaction_rows,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[0-9]+') THEN TRY_CAST(trim(transaction_id, ' ') AS BIGINT) END) IS NULL) AS null_transaction_ids,
         count(*) FILTER (WHERE amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END) IS NULL) AS bad_amounts,
         count(*) FILTER (WHERE transaction_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END) IS NULL) AS bad_dates
  FROM raw_transactions GROUP BY 1
), r AS (
  SELECT load_id, sum(n - 1) AS repeated_rows FROM (
    SELECT load_id, count(*) AS n FROM raw_customers
    GROUP BY customer_id, name, email, region, signup_date, landed_at, load_id
    UNION ALL SELECT load_id, count(*) FROM raw_transactions
    GROUP BY transaction_id, customer_id, amount, transaction_date, status, landed_at, load_id) x GROUP BY 1
)
SELECT coalesce(c.load_id, t.load_id) AS load_id, least(c.d, t.d) AS landing_date,
       coalesce(customer_rows, 0) AS customer_rows, coalesce(transaction_rows, 0) AS transaction_rows,
       CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows, coalesce(null_transaction_ids, 0) AS null_transaction_ids,
       coalesce(bad_amounts, 0) AS bad_amounts, coalesce(bad_dates, 0) AS bad_dates,
       coalesce(null_customer_ids, 0) AS null_customer_ids
FROM c FULL JOIN t ON c.load_id = t.load_id
LEFT JOIN r ON r.load_id = coalesce(c.load_id, t.load_id)
