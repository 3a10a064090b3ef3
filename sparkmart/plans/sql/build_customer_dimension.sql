-- Reference result of the build customer dimension job, for DuckDB over the landing tables.
WITH stg_c AS (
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
SELECT * FROM dim
