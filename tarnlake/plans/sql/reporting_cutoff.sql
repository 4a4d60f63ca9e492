-- Reporting cutoff: the least of the newest generated dates of the winning
-- deliveries of customers, periods, payments, campaign days and assignments,
-- and the next UTC midnight as the exclusive bound.
WITH newest AS (
    SELECT MAX(generated_for_date) AS newest FROM (
        SELECT CASE WHEN regexp_full_match(TRIM(_generated_for_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRIM(_generated_for_date) AS DATE) END AS generated_for_date,
               ROW_NUMBER() OVER (PARTITION BY k ORDER BY o DESC NULLS LAST, extracted_at DESC, r DESC) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(TRIM(customer_id), '[0-9]+') AND TRY_CAST(TRIM(customer_id) AS DECIMAL(38,0)) BETWEEN 1 AND 9223372036854775807 THEN TRY_CAST(TRIM(customer_id) AS DECIMAL(38,0)) END AS k, CASE WHEN regexp_full_match(TRIM(source_updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN TRY_CAST(TRIM(source_updated_at) AS TIMESTAMPTZ) END AS o, CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0)) ELSE -1 END AS r FROM stg_dim_customer)
        WHERE k IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT MAX(generated_for_date) AS newest FROM (
        SELECT CASE WHEN regexp_full_match(TRIM(_generated_for_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRIM(_generated_for_date) AS DATE) END AS generated_for_date,
               ROW_NUMBER() OVER (PARTITION BY k ORDER BY o DESC NULLS LAST, extracted_at DESC, r DESC) AS rn
        FROM (SELECT *, NULLIF(TRIM(subscription_period_id), '') AS k, CASE WHEN regexp_full_match(TRIM(source_updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN TRY_CAST(TRIM(source_updated_at) AS TIMESTAMPTZ) END AS o, CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0)) ELSE -1 END AS r FROM stg_fact_subscription_period)
        WHERE k IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT MAX(generated_for_date) AS newest FROM (
        SELECT CASE WHEN regexp_full_match(TRIM(_generated_for_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRIM(_generated_for_date) AS DATE) END AS generated_for_date,
               ROW_NUMBER() OVER (PARTITION BY k ORDER BY o DESC NULLS LAST, extracted_at DESC, r DESC) AS rn
        FROM (SELECT *, NULLIF(TRIM(payment_id), '') AS k, CASE WHEN regexp_full_match(TRIM(ingested_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN TRY_CAST(TRIM(ingested_at) AS TIMESTAMPTZ) END AS o, CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0)) ELSE -1 END AS r FROM stg_fact_payment)
        WHERE k IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT MAX(generated_for_date) AS newest FROM (
        SELECT CASE WHEN regexp_full_match(TRIM(_generated_for_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRIM(_generated_for_date) AS DATE) END AS generated_for_date,
               ROW_NUMBER() OVER (PARTITION BY k ORDER BY o DESC NULLS LAST, extracted_at DESC, r DESC) AS rn
        FROM (SELECT *, NULLIF(TRIM(assignment_id), '') AS k, CASE WHEN regexp_full_match(TRIM(source_updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN TRY_CAST(TRIM(source_updated_at) AS TIMESTAMPTZ) END AS o, CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0)) ELSE -1 END AS r FROM stg_fact_campaign_assignment)
        WHERE k IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT MAX(generated_for_date) FROM (
        SELECT CASE WHEN regexp_full_match(TRIM(_generated_for_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRIM(_generated_for_date) AS DATE) END AS generated_for_date,
               ROW_NUMBER() OVER (PARTITION BY d, c ORDER BY COALESCE(v, FALSE) DESC, CASE WHEN regexp_full_match(TRIM(_generated_for_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRIM(_generated_for_date) AS DATE) END DESC NULLS LAST,
                                  i DESC NULLS LAST, extracted_at DESC, r DESC) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(TRIM(metric_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN CAST(TRY_CAST(regexp_replace(TRIM(metric_date), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS DATE) END AS d, CASE WHEN regexp_full_match(TRIM(campaign_id), '[0-9]+') AND TRY_CAST(TRIM(campaign_id) AS DECIMAL(38,0)) BETWEEN 1 AND 2147483647 THEN TRY_CAST(TRIM(campaign_id) AS DECIMAL(38,0)) END AS c, ((regexp_full_match(TRIM(impressions), '[0-9]+') AND TRY_CAST(TRIM(impressions) AS DECIMAL(38,0)) <= 9223372036854775807) AND (regexp_full_match(TRIM(clicks), '[0-9]+') AND TRY_CAST(TRIM(clicks) AS DECIMAL(38,0)) <= 9223372036854775807) AND (regexp_full_match(TRIM(spend), '[+-]?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)') AND TRY_CAST(TRIM(spend) AS DECIMAL(38,2)) >= 0 AND TRY_CAST(TRIM(spend) AS DECIMAL(38,2)) < 10000000000) AND (regexp_full_match(TRIM(platform_attributed_conversions), '[0-9]+') AND TRY_CAST(TRIM(platform_attributed_conversions) AS DECIMAL(38,0)) <= 9223372036854775807) AND (CASE WHEN regexp_full_match(TRIM(ingested_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN TRY_CAST(TRIM(ingested_at) AS TIMESTAMPTZ) END) IS NOT NULL) AS v,
                     CASE WHEN regexp_full_match(TRIM(ingested_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN TRY_CAST(TRIM(ingested_at) AS TIMESTAMPTZ) END AS i, CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0)) ELSE -1 END AS r FROM stg_fact_campaign_daily)
        WHERE d IS NOT NULL AND c IS NOT NULL)
    WHERE rn = 1
)
SELECT MIN(newest) AS data_through_date,
       CAST(MIN(newest) + INTERVAL 1 DAY AS TIMESTAMP) AS data_through_exclusive
FROM newest
