-- Period deliveries where exactly one of end time and end reason is missing
-- or blank; flagged as selected when the delivery won its period id.
WITH conformed AS (
    SELECT
        _raw_row_id,
        NULLIF(TRIM(subscription_period_id), '') AS period_id,
        CASE
            WHEN regexp_full_match(TRIM(source_updated_at),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
            THEN TRY_CAST(TRIM(source_updated_at) AS TIMESTAMPTZ)
        END AS updated_at,
        extracted_at,
        CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0))
             ELSE -1 END AS raw_order
    FROM stg_fact_subscription_period
), winners AS (
    SELECT _raw_row_id FROM (
        SELECT _raw_row_id, ROW_NUMBER() OVER (PARTITION BY period_id
               ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, raw_order DESC) AS rn
        FROM conformed WHERE period_id IS NOT NULL)
    WHERE rn = 1
)
SELECT
    'fact_subscription_period' AS source_table,
    s._raw_row_id AS raw_row_id,
    COALESCE(TRIM(s.subscription_period_id), '<null>') AS business_key,
    'period_end_timestamp,end_reason' AS column_name,
    'inconsistent_null_pair' AS issue_code,
    concat_ws('|', s.period_end_timestamp, s.end_reason) AS raw_value,
    w._raw_row_id IS NOT NULL AS is_selected_delivery,
    s.source_s3_key,
    s.source_run_id
FROM stg_fact_subscription_period AS s
LEFT JOIN winners AS w ON w._raw_row_id = s._raw_row_id
WHERE (s.period_end_timestamp IS NULL OR TRIM(s.period_end_timestamp) = '')
   <> (s.end_reason IS NULL OR TRIM(s.end_reason) = '')
