-- Reference result of the invalid amount quarantine job, for DuckDB over the landing tables.
SELECT * FROM raw_transactions WHERE amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END) IS NULL
