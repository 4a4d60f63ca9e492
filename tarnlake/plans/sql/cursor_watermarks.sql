-- Committed cursor per source table: the highest loaded cursor end and the
-- manifest row holding it (ties: latest load time, then greatest key).
WITH source_tables(table_name) AS (
    VALUES ('dim_plan'), ('dim_campaign'), ('dim_customer'), ('fact_subscription_period'),
           ('fact_payment'), ('fact_campaign_daily'), ('fact_campaign_assignment')
), ranked AS (
    SELECT table_name, source_cursor_end, source_run_id, source_s3_key,
        ROW_NUMBER() OVER (PARTITION BY table_name
                           ORDER BY source_cursor_end DESC, loaded_at DESC, source_s3_key DESC) AS rn
    FROM etl_loaded_object
)
SELECT t.table_name,
       CAST(COALESCE(r.source_cursor_end, 0) AS BIGINT) AS last_cursor,
       r.source_run_id AS last_successful_run_id,
       r.source_s3_key AS last_successful_s3_key
FROM source_tables AS t
LEFT JOIN ranked AS r ON r.table_name = t.table_name AND r.rn = 1
