-- Integer text conformed per delivery and column: digits only (a .0 suffix
-- only where the source emits it), within 1..the type's maximum, else null.
WITH cells AS (
    SELECT 'fact_payment' AS source_table, _raw_row_id, 'attempt_number' AS column_name,
           attempt_number AS raw_value, FALSE AS dot_zero, 2147483647 AS hi FROM stg_fact_payment
    UNION ALL
    SELECT 'fact_payment', _raw_row_id, 'customer_id', customer_id, FALSE, 9223372036854775807 FROM stg_fact_payment
    UNION ALL
    SELECT 'dim_customer', _raw_row_id, 'customer_id', customer_id, FALSE, 9223372036854775807 FROM stg_dim_customer
    UNION ALL
    SELECT 'dim_customer', _raw_row_id, 'first_campaign_id', first_campaign_id, TRUE, 2147483647 FROM stg_dim_customer
    UNION ALL
    SELECT 'fact_campaign_assignment', _raw_row_id, 'campaign_id', campaign_id, FALSE, 2147483647
    FROM stg_fact_campaign_assignment
    UNION ALL
    SELECT 'fact_campaign_assignment', _raw_row_id, 'customer_id', customer_id, TRUE, 9223372036854775807
    FROM stg_fact_campaign_assignment
), shaped AS (
    SELECT *,
        CASE WHEN regexp_full_match(TRIM(raw_value), CASE WHEN dot_zero THEN '[0-9]+(\.0+)?' ELSE '[0-9]+' END)
             THEN TRY_CAST(regexp_replace(TRIM(raw_value), '\.0+$', '') AS DECIMAL(38,0)) END AS n
    FROM cells
)
SELECT source_table, _raw_row_id, column_name, raw_value,
       CASE WHEN n BETWEEN 1 AND hi THEN CAST(n AS BIGINT) END AS value
FROM shaped
