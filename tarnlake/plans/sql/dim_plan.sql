-- Plan dimension: newest generated delivery per valid plan id, prices exact
-- to cents (rejected, never rounded), lesson limit with an optional .0.
WITH cleaned AS (
    SELECT
        CASE WHEN regexp_full_match(TRIM(plan_id), '[0-9]+')
                  AND TRY_CAST(TRIM(plan_id) AS DECIMAL(38,0)) BETWEEN 1 AND 32767
             THEN CAST(TRIM(plan_id) AS SMALLINT) END AS plan_id,
        NULLIF(TRIM(plan_name), '') AS plan_name,
        CASE WHEN regexp_full_match(TRIM(monthly_price), '[+-]?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)')
                  AND TRY_CAST(TRIM(monthly_price) AS DECIMAL(38,2)) >= 0
                  AND TRY_CAST(TRIM(monthly_price) AS DECIMAL(38,2)) < 100000000
             THEN CAST(TRY_CAST(TRIM(monthly_price) AS DECIMAL(38,2)) AS DECIMAL(10,2)) END AS monthly_price,
        CASE WHEN regexp_full_match(TRIM(estimated_monthly_variable_cost),
                                    '[+-]?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)')
                  AND TRY_CAST(TRIM(estimated_monthly_variable_cost) AS DECIMAL(38,2)) >= 0
                  AND TRY_CAST(TRIM(estimated_monthly_variable_cost) AS DECIMAL(38,2)) < 100000000
             THEN CAST(TRY_CAST(TRIM(estimated_monthly_variable_cost) AS DECIMAL(38,2)) AS DECIMAL(10,2))
        END AS estimated_monthly_variable_cost,
        CASE WHEN regexp_full_match(TRIM(weekly_recorded_lesson_limit), '[0-9]+(\.0+)?')
             THEN CAST(TRY_CAST(regexp_replace(TRIM(weekly_recorded_lesson_limit), '\.0+$', '') AS DECIMAL(38,0))
                       AS INTEGER) END AS weekly_recorded_lesson_limit,
        CASE WHEN regexp_full_match(TRIM(private_sessions_per_month), '[0-9]+')
             THEN CAST(TRIM(private_sessions_per_month) AS INTEGER) END AS private_sessions_per_month,
        CASE LOWER(TRIM(is_paid_plan)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_paid_plan,
        CASE WHEN regexp_full_match(TRIM(_generated_for_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(TRIM(_generated_for_date) AS DATE) END AS generated_for_date,
        _raw_row_id AS selected_raw_row_id, source_s3_key, source_run_id, extracted_at,
        CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0))
             ELSE -1 END AS raw_order
    FROM stg_dim_plan
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY plan_id
                                 ORDER BY generated_for_date DESC NULLS LAST, extracted_at DESC, raw_order DESC) AS rn
    FROM cleaned
    WHERE plan_id IS NOT NULL
)
SELECT plan_id, plan_name, monthly_price, estimated_monthly_variable_cost, weekly_recorded_lesson_limit,
       private_sessions_per_month, is_paid_plan, generated_for_date, selected_raw_row_id, source_s3_key,
       source_run_id, TIMESTAMP '2026-09-10 00:00:00' AS transformed_at
FROM ranked
WHERE rn = 1
