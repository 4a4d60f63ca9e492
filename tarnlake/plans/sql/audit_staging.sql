-- Staging invariants per source table; sound staging gives no rows.
WITH staged AS (
    SELECT 'dim_plan' AS table_name, _raw_row_id, source_s3_key, source_cursor_end FROM stg_dim_plan
    UNION ALL SELECT 'dim_campaign', _raw_row_id, source_s3_key, source_cursor_end FROM stg_dim_campaign
    UNION ALL SELECT 'dim_customer', _raw_row_id, source_s3_key, source_cursor_end FROM stg_dim_customer
    UNION ALL SELECT 'fact_subscription_period', _raw_row_id, source_s3_key, source_cursor_end
              FROM stg_fact_subscription_period
    UNION ALL SELECT 'fact_payment', _raw_row_id, source_s3_key, source_cursor_end FROM stg_fact_payment
    UNION ALL SELECT 'fact_campaign_daily', _raw_row_id, source_s3_key, source_cursor_end FROM stg_fact_campaign_daily
    UNION ALL SELECT 'fact_campaign_assignment', _raw_row_id, source_s3_key, source_cursor_end
              FROM stg_fact_campaign_assignment
), dup AS (
    SELECT table_name, COUNT(*) AS n FROM (
        SELECT table_name, _raw_row_id FROM staged GROUP BY 1, 2 HAVING COUNT(*) > 1) GROUP BY 1
), orphan AS (
    SELECT s.table_name, COUNT(*) AS n FROM staged s
    LEFT JOIN etl_loaded_object m ON m.source_s3_key = s.source_s3_key AND m.table_name = s.table_name
    WHERE m.source_s3_key IS NULL GROUP BY 1
), under AS (
    SELECT p.table_name, COUNT(*) AS n FROM (
        SELECT table_name, source_s3_key, COUNT(*) AS staged FROM staged GROUP BY 1, 2) p
    JOIN etl_loaded_object m ON m.source_s3_key = p.source_s3_key AND m.table_name = p.table_name
    WHERE m.source_row_count < p.staged GROUP BY 1
), ends AS (
    SELECT s.table_name, s.staged_end, m.manifest_end FROM
        (SELECT table_name, MAX(source_cursor_end) AS staged_end FROM staged GROUP BY 1) s
        FULL OUTER JOIN (SELECT table_name, MAX(source_cursor_end) AS manifest_end FROM etl_loaded_object GROUP BY 1) m
        USING (table_name)
)
SELECT table_name, 'duplicate_raw_id' AS rule, CAST(n AS VARCHAR) AS detail FROM dup
UNION ALL SELECT table_name, 'orphan_row', CAST(n AS VARCHAR) FROM orphan
UNION ALL SELECT table_name, 'undercounted_page', CAST(n AS VARCHAR) FROM under
UNION ALL SELECT table_name, 'watermark_mismatch',
                 COALESCE(CAST(manifest_end AS VARCHAR), 'null') || '/' || COALESCE(CAST(staged_end AS VARCHAR), 'null')
          FROM ends WHERE manifest_end IS DISTINCT FROM staged_end
