-- Reference result of the stream landing metrics job, for DuckDB over the landing tables.
SELECT date_trunc('day', landed_at) AS window_start, date_trunc('day', landed_at) + INTERVAL 1 DAY AS window_end,
       count(*) AS rows,
       count(*) FILTER (WHERE amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END) IS NULL) AS bad_amounts,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[0-9]+') THEN TRY_CAST(trim(transaction_id, ' ') AS BIGINT) END) IS NULL) AS null_ids,
       count(*) FILTER (WHERE upper(nullif(trim(status, ' '), '')) IN ('SUCCESS', 'COMPLETED', 'PAID')) AS successful
FROM raw_transactions
GROUP BY 1, 2
