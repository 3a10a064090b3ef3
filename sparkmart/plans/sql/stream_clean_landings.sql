-- Reference result of the stream clean landings job, for DuckDB over the landing tables.
SELECT CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[0-9]+') THEN TRY_CAST(trim(transaction_id, ' ') AS BIGINT) END AS transaction_id,
       CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount_clean,
       CASE WHEN amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END) IS NULL THEN amount END AS amount_invalid_raw,
       CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS transaction_date,
       upper(nullif(trim(status, ' '), '')) AS status,
       coalesce(upper(nullif(trim(status, ' '), '')) IN ('SUCCESS', 'COMPLETED', 'PAID'), false) AS is_success,
       landed_at, load_id, landed_at AS ingestion_ts
FROM (SELECT DISTINCT * FROM raw_transactions)
