-- Profile of every staging table (counts of rows, raw ids, key groups, excess
-- and exactly repeated deliveries) and of every business column (nulls,
-- blanks, raw and normalized labels).
SELECT 'dim_plan' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM stg_dim_plan) AS "rows",
       (SELECT COUNT(DISTINCT _raw_row_id) FROM stg_dim_plan) AS raw_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(plan_id) FROM stg_dim_plan WHERE TRIM(plan_id) IS NOT NULL)) AS key_groups,
       (SELECT COUNT(*) FROM stg_dim_plan WHERE TRIM(plan_id) IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(plan_id) FROM stg_dim_plan WHERE TRIM(plan_id) IS NOT NULL)) AS excess_deliveries,
       (SELECT COUNT(*) FROM stg_dim_plan) - (SELECT COUNT(*) FROM (SELECT DISTINCT _generated_for_date, plan_id, plan_name, monthly_price, estimated_monthly_variable_cost, weekly_recorded_lesson_limit, private_sessions_per_month, is_paid_plan FROM stg_dim_plan)) AS exact_duplicates,
       CAST(NULL AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS raw_labels,
       CAST(NULL AS BIGINT) AS normalized_labels
UNION ALL
SELECT 'dim_plan', 'plan_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE plan_id IS NULL), COUNT(*) FILTER (WHERE plan_id IS NOT NULL AND TRIM(plan_id) = ''),
       COUNT(DISTINCT plan_id), COUNT(DISTINCT CASE WHEN TRIM(plan_id) <> '' THEN LOWER(TRIM(plan_id)) END)
FROM stg_dim_plan
UNION ALL
SELECT 'dim_plan', 'plan_name', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE plan_name IS NULL), COUNT(*) FILTER (WHERE plan_name IS NOT NULL AND TRIM(plan_name) = ''),
       COUNT(DISTINCT plan_name), COUNT(DISTINCT CASE WHEN TRIM(plan_name) <> '' THEN LOWER(TRIM(plan_name)) END)
FROM stg_dim_plan
UNION ALL
SELECT 'dim_plan', 'monthly_price', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE monthly_price IS NULL), COUNT(*) FILTER (WHERE monthly_price IS NOT NULL AND TRIM(monthly_price) = ''),
       COUNT(DISTINCT monthly_price), COUNT(DISTINCT CASE WHEN TRIM(monthly_price) <> '' THEN LOWER(TRIM(monthly_price)) END)
FROM stg_dim_plan
UNION ALL
SELECT 'dim_plan', 'estimated_monthly_variable_cost', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE estimated_monthly_variable_cost IS NULL), COUNT(*) FILTER (WHERE estimated_monthly_variable_cost IS NOT NULL AND TRIM(estimated_monthly_variable_cost) = ''),
       COUNT(DISTINCT estimated_monthly_variable_cost), COUNT(DISTINCT CASE WHEN TRIM(estimated_monthly_variable_cost) <> '' THEN LOWER(TRIM(estimated_monthly_variable_cost)) END)
FROM stg_dim_plan
UNION ALL
SELECT 'dim_plan', 'weekly_recorded_lesson_limit', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE weekly_recorded_lesson_limit IS NULL), COUNT(*) FILTER (WHERE weekly_recorded_lesson_limit IS NOT NULL AND TRIM(weekly_recorded_lesson_limit) = ''),
       COUNT(DISTINCT weekly_recorded_lesson_limit), COUNT(DISTINCT CASE WHEN TRIM(weekly_recorded_lesson_limit) <> '' THEN LOWER(TRIM(weekly_recorded_lesson_limit)) END)
FROM stg_dim_plan
UNION ALL
SELECT 'dim_plan', 'private_sessions_per_month', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE private_sessions_per_month IS NULL), COUNT(*) FILTER (WHERE private_sessions_per_month IS NOT NULL AND TRIM(private_sessions_per_month) = ''),
       COUNT(DISTINCT private_sessions_per_month), COUNT(DISTINCT CASE WHEN TRIM(private_sessions_per_month) <> '' THEN LOWER(TRIM(private_sessions_per_month)) END)
FROM stg_dim_plan
UNION ALL
SELECT 'dim_plan', 'is_paid_plan', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE is_paid_plan IS NULL), COUNT(*) FILTER (WHERE is_paid_plan IS NOT NULL AND TRIM(is_paid_plan) = ''),
       COUNT(DISTINCT is_paid_plan), COUNT(DISTINCT CASE WHEN TRIM(is_paid_plan) <> '' THEN LOWER(TRIM(is_paid_plan)) END)
FROM stg_dim_plan
UNION ALL
SELECT 'dim_campaign' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM stg_dim_campaign) AS "rows",
       (SELECT COUNT(DISTINCT _raw_row_id) FROM stg_dim_campaign) AS raw_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(campaign_id) FROM stg_dim_campaign WHERE TRIM(campaign_id) IS NOT NULL)) AS key_groups,
       (SELECT COUNT(*) FROM stg_dim_campaign WHERE TRIM(campaign_id) IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(campaign_id) FROM stg_dim_campaign WHERE TRIM(campaign_id) IS NOT NULL)) AS excess_deliveries,
       (SELECT COUNT(*) FROM stg_dim_campaign) - (SELECT COUNT(*) FROM (SELECT DISTINCT _generated_for_date, campaign_id, campaign_name, channel, objective, active_start_date, active_end_date, default_treatment_share, is_evergreen FROM stg_dim_campaign)) AS exact_duplicates,
       CAST(NULL AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS raw_labels,
       CAST(NULL AS BIGINT) AS normalized_labels
UNION ALL
SELECT 'dim_campaign', 'campaign_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE campaign_id IS NULL), COUNT(*) FILTER (WHERE campaign_id IS NOT NULL AND TRIM(campaign_id) = ''),
       COUNT(DISTINCT campaign_id), COUNT(DISTINCT CASE WHEN TRIM(campaign_id) <> '' THEN LOWER(TRIM(campaign_id)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'campaign_name', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE campaign_name IS NULL), COUNT(*) FILTER (WHERE campaign_name IS NOT NULL AND TRIM(campaign_name) = ''),
       COUNT(DISTINCT campaign_name), COUNT(DISTINCT CASE WHEN TRIM(campaign_name) <> '' THEN LOWER(TRIM(campaign_name)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'channel', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE channel IS NULL), COUNT(*) FILTER (WHERE channel IS NOT NULL AND TRIM(channel) = ''),
       COUNT(DISTINCT channel), COUNT(DISTINCT CASE WHEN TRIM(channel) <> '' THEN LOWER(TRIM(channel)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'objective', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE objective IS NULL), COUNT(*) FILTER (WHERE objective IS NOT NULL AND TRIM(objective) = ''),
       COUNT(DISTINCT objective), COUNT(DISTINCT CASE WHEN TRIM(objective) <> '' THEN LOWER(TRIM(objective)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'primary_conversion_event', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE primary_conversion_event IS NULL), COUNT(*) FILTER (WHERE primary_conversion_event IS NOT NULL AND TRIM(primary_conversion_event) = ''),
       COUNT(DISTINCT primary_conversion_event), COUNT(DISTINCT CASE WHEN TRIM(primary_conversion_event) <> '' THEN LOWER(TRIM(primary_conversion_event)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'active_start_date', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE active_start_date IS NULL), COUNT(*) FILTER (WHERE active_start_date IS NOT NULL AND TRIM(active_start_date) = ''),
       COUNT(DISTINCT active_start_date), COUNT(DISTINCT CASE WHEN TRIM(active_start_date) <> '' THEN LOWER(TRIM(active_start_date)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'active_end_date', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE active_end_date IS NULL), COUNT(*) FILTER (WHERE active_end_date IS NOT NULL AND TRIM(active_end_date) = ''),
       COUNT(DISTINCT active_end_date), COUNT(DISTINCT CASE WHEN TRIM(active_end_date) <> '' THEN LOWER(TRIM(active_end_date)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'default_treatment_share', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE default_treatment_share IS NULL), COUNT(*) FILTER (WHERE default_treatment_share IS NOT NULL AND TRIM(default_treatment_share) = ''),
       COUNT(DISTINCT default_treatment_share), COUNT(DISTINCT CASE WHEN TRIM(default_treatment_share) <> '' THEN LOWER(TRIM(default_treatment_share)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_campaign', 'is_evergreen', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE is_evergreen IS NULL), COUNT(*) FILTER (WHERE is_evergreen IS NOT NULL AND TRIM(is_evergreen) = ''),
       COUNT(DISTINCT is_evergreen), COUNT(DISTINCT CASE WHEN TRIM(is_evergreen) <> '' THEN LOWER(TRIM(is_evergreen)) END)
FROM stg_dim_campaign
UNION ALL
SELECT 'dim_customer' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM stg_dim_customer) AS "rows",
       (SELECT COUNT(DISTINCT _raw_row_id) FROM stg_dim_customer) AS raw_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(customer_id) FROM stg_dim_customer WHERE TRIM(customer_id) IS NOT NULL)) AS key_groups,
       (SELECT COUNT(*) FROM stg_dim_customer WHERE TRIM(customer_id) IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(customer_id) FROM stg_dim_customer WHERE TRIM(customer_id) IS NOT NULL)) AS excess_deliveries,
       (SELECT COUNT(*) FROM stg_dim_customer) - (SELECT COUNT(*) FROM (SELECT DISTINCT _generated_for_date, customer_id, prospect_key, email, signup_timestamp, state, experience_level, initial_acquisition_channel, first_campaign_id, source_updated_at FROM stg_dim_customer)) AS exact_duplicates,
       CAST(NULL AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS raw_labels,
       CAST(NULL AS BIGINT) AS normalized_labels
UNION ALL
SELECT 'dim_customer', 'customer_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND TRIM(customer_id) = ''),
       COUNT(DISTINCT customer_id), COUNT(DISTINCT CASE WHEN TRIM(customer_id) <> '' THEN LOWER(TRIM(customer_id)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'prospect_key', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE prospect_key IS NULL), COUNT(*) FILTER (WHERE prospect_key IS NOT NULL AND TRIM(prospect_key) = ''),
       COUNT(DISTINCT prospect_key), COUNT(DISTINCT CASE WHEN TRIM(prospect_key) <> '' THEN LOWER(TRIM(prospect_key)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'email', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE email IS NULL), COUNT(*) FILTER (WHERE email IS NOT NULL AND TRIM(email) = ''),
       COUNT(DISTINCT email), COUNT(DISTINCT CASE WHEN TRIM(email) <> '' THEN LOWER(TRIM(email)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'signup_timestamp', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE signup_timestamp IS NULL), COUNT(*) FILTER (WHERE signup_timestamp IS NOT NULL AND TRIM(signup_timestamp) = ''),
       COUNT(DISTINCT signup_timestamp), COUNT(DISTINCT CASE WHEN TRIM(signup_timestamp) <> '' THEN LOWER(TRIM(signup_timestamp)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'state', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE state IS NULL), COUNT(*) FILTER (WHERE state IS NOT NULL AND TRIM(state) = ''),
       COUNT(DISTINCT state), COUNT(DISTINCT CASE WHEN TRIM(state) <> '' THEN LOWER(TRIM(state)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'experience_level', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE experience_level IS NULL), COUNT(*) FILTER (WHERE experience_level IS NOT NULL AND TRIM(experience_level) = ''),
       COUNT(DISTINCT experience_level), COUNT(DISTINCT CASE WHEN TRIM(experience_level) <> '' THEN LOWER(TRIM(experience_level)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'initial_acquisition_channel', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE initial_acquisition_channel IS NULL), COUNT(*) FILTER (WHERE initial_acquisition_channel IS NOT NULL AND TRIM(initial_acquisition_channel) = ''),
       COUNT(DISTINCT initial_acquisition_channel), COUNT(DISTINCT CASE WHEN TRIM(initial_acquisition_channel) <> '' THEN LOWER(TRIM(initial_acquisition_channel)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'first_campaign_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE first_campaign_id IS NULL), COUNT(*) FILTER (WHERE first_campaign_id IS NOT NULL AND TRIM(first_campaign_id) = ''),
       COUNT(DISTINCT first_campaign_id), COUNT(DISTINCT CASE WHEN TRIM(first_campaign_id) <> '' THEN LOWER(TRIM(first_campaign_id)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'dim_customer', 'source_updated_at', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE source_updated_at IS NULL), COUNT(*) FILTER (WHERE source_updated_at IS NOT NULL AND TRIM(source_updated_at) = ''),
       COUNT(DISTINCT source_updated_at), COUNT(DISTINCT CASE WHEN TRIM(source_updated_at) <> '' THEN LOWER(TRIM(source_updated_at)) END)
FROM stg_dim_customer
UNION ALL
SELECT 'fact_subscription_period' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM stg_fact_subscription_period) AS "rows",
       (SELECT COUNT(DISTINCT _raw_row_id) FROM stg_fact_subscription_period) AS raw_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(subscription_period_id) FROM stg_fact_subscription_period WHERE TRIM(subscription_period_id) IS NOT NULL)) AS key_groups,
       (SELECT COUNT(*) FROM stg_fact_subscription_period WHERE TRIM(subscription_period_id) IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(subscription_period_id) FROM stg_fact_subscription_period WHERE TRIM(subscription_period_id) IS NOT NULL)) AS excess_deliveries,
       (SELECT COUNT(*) FROM stg_fact_subscription_period) - (SELECT COUNT(*) FROM (SELECT DISTINCT _generated_for_date, subscription_period_id, customer_id, plan_id, period_start_timestamp, period_end_timestamp, end_reason, source_updated_at FROM stg_fact_subscription_period)) AS exact_duplicates,
       CAST(NULL AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS raw_labels,
       CAST(NULL AS BIGINT) AS normalized_labels
UNION ALL
SELECT 'fact_subscription_period', 'subscription_period_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE subscription_period_id IS NULL), COUNT(*) FILTER (WHERE subscription_period_id IS NOT NULL AND TRIM(subscription_period_id) = ''),
       COUNT(DISTINCT subscription_period_id), COUNT(DISTINCT CASE WHEN TRIM(subscription_period_id) <> '' THEN LOWER(TRIM(subscription_period_id)) END)
FROM stg_fact_subscription_period
UNION ALL
SELECT 'fact_subscription_period', 'customer_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND TRIM(customer_id) = ''),
       COUNT(DISTINCT customer_id), COUNT(DISTINCT CASE WHEN TRIM(customer_id) <> '' THEN LOWER(TRIM(customer_id)) END)
FROM stg_fact_subscription_period
UNION ALL
SELECT 'fact_subscription_period', 'plan_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE plan_id IS NULL), COUNT(*) FILTER (WHERE plan_id IS NOT NULL AND TRIM(plan_id) = ''),
       COUNT(DISTINCT plan_id), COUNT(DISTINCT CASE WHEN TRIM(plan_id) <> '' THEN LOWER(TRIM(plan_id)) END)
FROM stg_fact_subscription_period
UNION ALL
SELECT 'fact_subscription_period', 'period_start_timestamp', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE period_start_timestamp IS NULL), COUNT(*) FILTER (WHERE period_start_timestamp IS NOT NULL AND TRIM(period_start_timestamp) = ''),
       COUNT(DISTINCT period_start_timestamp), COUNT(DISTINCT CASE WHEN TRIM(period_start_timestamp) <> '' THEN LOWER(TRIM(period_start_timestamp)) END)
FROM stg_fact_subscription_period
UNION ALL
SELECT 'fact_subscription_period', 'period_end_timestamp', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE period_end_timestamp IS NULL), COUNT(*) FILTER (WHERE period_end_timestamp IS NOT NULL AND TRIM(period_end_timestamp) = ''),
       COUNT(DISTINCT period_end_timestamp), COUNT(DISTINCT CASE WHEN TRIM(period_end_timestamp) <> '' THEN LOWER(TRIM(period_end_timestamp)) END)
FROM stg_fact_subscription_period
UNION ALL
SELECT 'fact_subscription_period', 'end_reason', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE end_reason IS NULL), COUNT(*) FILTER (WHERE end_reason IS NOT NULL AND TRIM(end_reason) = ''),
       COUNT(DISTINCT end_reason), COUNT(DISTINCT CASE WHEN TRIM(end_reason) <> '' THEN LOWER(TRIM(end_reason)) END)
FROM stg_fact_subscription_period
UNION ALL
SELECT 'fact_subscription_period', 'source_updated_at', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE source_updated_at IS NULL), COUNT(*) FILTER (WHERE source_updated_at IS NOT NULL AND TRIM(source_updated_at) = ''),
       COUNT(DISTINCT source_updated_at), COUNT(DISTINCT CASE WHEN TRIM(source_updated_at) <> '' THEN LOWER(TRIM(source_updated_at)) END)
FROM stg_fact_subscription_period
UNION ALL
SELECT 'fact_payment' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM stg_fact_payment) AS "rows",
       (SELECT COUNT(DISTINCT _raw_row_id) FROM stg_fact_payment) AS raw_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(payment_id) FROM stg_fact_payment WHERE TRIM(payment_id) IS NOT NULL)) AS key_groups,
       (SELECT COUNT(*) FROM stg_fact_payment WHERE TRIM(payment_id) IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(payment_id) FROM stg_fact_payment WHERE TRIM(payment_id) IS NOT NULL)) AS excess_deliveries,
       (SELECT COUNT(*) FROM stg_fact_payment) - (SELECT COUNT(*) FROM (SELECT DISTINCT _generated_for_date, payment_id, subscription_period_id, customer_id, payment_timestamp, amount, payment_type, payment_status, attempt_number, ingested_at FROM stg_fact_payment)) AS exact_duplicates,
       CAST(NULL AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS raw_labels,
       CAST(NULL AS BIGINT) AS normalized_labels
UNION ALL
SELECT 'fact_payment', 'payment_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE payment_id IS NULL), COUNT(*) FILTER (WHERE payment_id IS NOT NULL AND TRIM(payment_id) = ''),
       COUNT(DISTINCT payment_id), COUNT(DISTINCT CASE WHEN TRIM(payment_id) <> '' THEN LOWER(TRIM(payment_id)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'subscription_period_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE subscription_period_id IS NULL), COUNT(*) FILTER (WHERE subscription_period_id IS NOT NULL AND TRIM(subscription_period_id) = ''),
       COUNT(DISTINCT subscription_period_id), COUNT(DISTINCT CASE WHEN TRIM(subscription_period_id) <> '' THEN LOWER(TRIM(subscription_period_id)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'customer_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND TRIM(customer_id) = ''),
       COUNT(DISTINCT customer_id), COUNT(DISTINCT CASE WHEN TRIM(customer_id) <> '' THEN LOWER(TRIM(customer_id)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'payment_timestamp', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE payment_timestamp IS NULL), COUNT(*) FILTER (WHERE payment_timestamp IS NOT NULL AND TRIM(payment_timestamp) = ''),
       COUNT(DISTINCT payment_timestamp), COUNT(DISTINCT CASE WHEN TRIM(payment_timestamp) <> '' THEN LOWER(TRIM(payment_timestamp)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'amount', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE amount IS NULL), COUNT(*) FILTER (WHERE amount IS NOT NULL AND TRIM(amount) = ''),
       COUNT(DISTINCT amount), COUNT(DISTINCT CASE WHEN TRIM(amount) <> '' THEN LOWER(TRIM(amount)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'payment_type', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE payment_type IS NULL), COUNT(*) FILTER (WHERE payment_type IS NOT NULL AND TRIM(payment_type) = ''),
       COUNT(DISTINCT payment_type), COUNT(DISTINCT CASE WHEN TRIM(payment_type) <> '' THEN LOWER(TRIM(payment_type)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'payment_status', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE payment_status IS NULL), COUNT(*) FILTER (WHERE payment_status IS NOT NULL AND TRIM(payment_status) = ''),
       COUNT(DISTINCT payment_status), COUNT(DISTINCT CASE WHEN TRIM(payment_status) <> '' THEN LOWER(TRIM(payment_status)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'attempt_number', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE attempt_number IS NULL), COUNT(*) FILTER (WHERE attempt_number IS NOT NULL AND TRIM(attempt_number) = ''),
       COUNT(DISTINCT attempt_number), COUNT(DISTINCT CASE WHEN TRIM(attempt_number) <> '' THEN LOWER(TRIM(attempt_number)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_payment', 'ingested_at', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE ingested_at IS NULL), COUNT(*) FILTER (WHERE ingested_at IS NOT NULL AND TRIM(ingested_at) = ''),
       COUNT(DISTINCT ingested_at), COUNT(DISTINCT CASE WHEN TRIM(ingested_at) <> '' THEN LOWER(TRIM(ingested_at)) END)
FROM stg_fact_payment
UNION ALL
SELECT 'fact_campaign_daily' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM stg_fact_campaign_daily) AS "rows",
       (SELECT COUNT(DISTINCT _raw_row_id) FROM stg_fact_campaign_daily) AS raw_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(metric_date), TRIM(campaign_id) FROM stg_fact_campaign_daily WHERE TRIM(metric_date) IS NOT NULL AND TRIM(campaign_id) IS NOT NULL)) AS key_groups,
       (SELECT COUNT(*) FROM stg_fact_campaign_daily WHERE TRIM(metric_date) IS NOT NULL AND TRIM(campaign_id) IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(metric_date), TRIM(campaign_id) FROM stg_fact_campaign_daily WHERE TRIM(metric_date) IS NOT NULL AND TRIM(campaign_id) IS NOT NULL)) AS excess_deliveries,
       (SELECT COUNT(*) FROM stg_fact_campaign_daily) - (SELECT COUNT(*) FROM (SELECT DISTINCT _generated_for_date, metric_date, campaign_id, impressions, clicks, spend, platform_attributed_conversions, ingested_at FROM stg_fact_campaign_daily)) AS exact_duplicates,
       CAST(NULL AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS raw_labels,
       CAST(NULL AS BIGINT) AS normalized_labels
UNION ALL
SELECT 'fact_campaign_daily', 'metric_date', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE metric_date IS NULL), COUNT(*) FILTER (WHERE metric_date IS NOT NULL AND TRIM(metric_date) = ''),
       COUNT(DISTINCT metric_date), COUNT(DISTINCT CASE WHEN TRIM(metric_date) <> '' THEN LOWER(TRIM(metric_date)) END)
FROM stg_fact_campaign_daily
UNION ALL
SELECT 'fact_campaign_daily', 'campaign_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE campaign_id IS NULL), COUNT(*) FILTER (WHERE campaign_id IS NOT NULL AND TRIM(campaign_id) = ''),
       COUNT(DISTINCT campaign_id), COUNT(DISTINCT CASE WHEN TRIM(campaign_id) <> '' THEN LOWER(TRIM(campaign_id)) END)
FROM stg_fact_campaign_daily
UNION ALL
SELECT 'fact_campaign_daily', 'impressions', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE impressions IS NULL), COUNT(*) FILTER (WHERE impressions IS NOT NULL AND TRIM(impressions) = ''),
       COUNT(DISTINCT impressions), COUNT(DISTINCT CASE WHEN TRIM(impressions) <> '' THEN LOWER(TRIM(impressions)) END)
FROM stg_fact_campaign_daily
UNION ALL
SELECT 'fact_campaign_daily', 'clicks', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE clicks IS NULL), COUNT(*) FILTER (WHERE clicks IS NOT NULL AND TRIM(clicks) = ''),
       COUNT(DISTINCT clicks), COUNT(DISTINCT CASE WHEN TRIM(clicks) <> '' THEN LOWER(TRIM(clicks)) END)
FROM stg_fact_campaign_daily
UNION ALL
SELECT 'fact_campaign_daily', 'spend', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE spend IS NULL), COUNT(*) FILTER (WHERE spend IS NOT NULL AND TRIM(spend) = ''),
       COUNT(DISTINCT spend), COUNT(DISTINCT CASE WHEN TRIM(spend) <> '' THEN LOWER(TRIM(spend)) END)
FROM stg_fact_campaign_daily
UNION ALL
SELECT 'fact_campaign_daily', 'platform_attributed_conversions', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE platform_attributed_conversions IS NULL), COUNT(*) FILTER (WHERE platform_attributed_conversions IS NOT NULL AND TRIM(platform_attributed_conversions) = ''),
       COUNT(DISTINCT platform_attributed_conversions), COUNT(DISTINCT CASE WHEN TRIM(platform_attributed_conversions) <> '' THEN LOWER(TRIM(platform_attributed_conversions)) END)
FROM stg_fact_campaign_daily
UNION ALL
SELECT 'fact_campaign_daily', 'ingested_at', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE ingested_at IS NULL), COUNT(*) FILTER (WHERE ingested_at IS NOT NULL AND TRIM(ingested_at) = ''),
       COUNT(DISTINCT ingested_at), COUNT(DISTINCT CASE WHEN TRIM(ingested_at) <> '' THEN LOWER(TRIM(ingested_at)) END)
FROM stg_fact_campaign_daily
UNION ALL
SELECT 'fact_campaign_assignment' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM stg_fact_campaign_assignment) AS "rows",
       (SELECT COUNT(DISTINCT _raw_row_id) FROM stg_fact_campaign_assignment) AS raw_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(assignment_id) FROM stg_fact_campaign_assignment WHERE TRIM(assignment_id) IS NOT NULL)) AS key_groups,
       (SELECT COUNT(*) FROM stg_fact_campaign_assignment WHERE TRIM(assignment_id) IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(assignment_id) FROM stg_fact_campaign_assignment WHERE TRIM(assignment_id) IS NOT NULL)) AS excess_deliveries,
       (SELECT COUNT(*) FROM stg_fact_campaign_assignment) - (SELECT COUNT(*) FROM (SELECT DISTINCT _generated_for_date, assignment_id, campaign_id, measurement_window_id, prospect_key, customer_id, assignment_arm, assigned_at, first_exposed_at, source_updated_at FROM stg_fact_campaign_assignment)) AS exact_duplicates,
       CAST(NULL AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS raw_labels,
       CAST(NULL AS BIGINT) AS normalized_labels
UNION ALL
SELECT 'fact_campaign_assignment', 'assignment_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE assignment_id IS NULL), COUNT(*) FILTER (WHERE assignment_id IS NOT NULL AND TRIM(assignment_id) = ''),
       COUNT(DISTINCT assignment_id), COUNT(DISTINCT CASE WHEN TRIM(assignment_id) <> '' THEN LOWER(TRIM(assignment_id)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'campaign_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE campaign_id IS NULL), COUNT(*) FILTER (WHERE campaign_id IS NOT NULL AND TRIM(campaign_id) = ''),
       COUNT(DISTINCT campaign_id), COUNT(DISTINCT CASE WHEN TRIM(campaign_id) <> '' THEN LOWER(TRIM(campaign_id)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'measurement_window_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE measurement_window_id IS NULL), COUNT(*) FILTER (WHERE measurement_window_id IS NOT NULL AND TRIM(measurement_window_id) = ''),
       COUNT(DISTINCT measurement_window_id), COUNT(DISTINCT CASE WHEN TRIM(measurement_window_id) <> '' THEN LOWER(TRIM(measurement_window_id)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'prospect_key', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE prospect_key IS NULL), COUNT(*) FILTER (WHERE prospect_key IS NOT NULL AND TRIM(prospect_key) = ''),
       COUNT(DISTINCT prospect_key), COUNT(DISTINCT CASE WHEN TRIM(prospect_key) <> '' THEN LOWER(TRIM(prospect_key)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'customer_id', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND TRIM(customer_id) = ''),
       COUNT(DISTINCT customer_id), COUNT(DISTINCT CASE WHEN TRIM(customer_id) <> '' THEN LOWER(TRIM(customer_id)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'assignment_arm', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE assignment_arm IS NULL), COUNT(*) FILTER (WHERE assignment_arm IS NOT NULL AND TRIM(assignment_arm) = ''),
       COUNT(DISTINCT assignment_arm), COUNT(DISTINCT CASE WHEN TRIM(assignment_arm) <> '' THEN LOWER(TRIM(assignment_arm)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'assigned_at', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE assigned_at IS NULL), COUNT(*) FILTER (WHERE assigned_at IS NOT NULL AND TRIM(assigned_at) = ''),
       COUNT(DISTINCT assigned_at), COUNT(DISTINCT CASE WHEN TRIM(assigned_at) <> '' THEN LOWER(TRIM(assigned_at)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'first_exposed_at', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE first_exposed_at IS NULL), COUNT(*) FILTER (WHERE first_exposed_at IS NOT NULL AND TRIM(first_exposed_at) = ''),
       COUNT(DISTINCT first_exposed_at), COUNT(DISTINCT CASE WHEN TRIM(first_exposed_at) <> '' THEN LOWER(TRIM(first_exposed_at)) END)
FROM stg_fact_campaign_assignment
UNION ALL
SELECT 'fact_campaign_assignment', 'source_updated_at', NULL, NULL, NULL, NULL, NULL,
       COUNT(*) FILTER (WHERE source_updated_at IS NULL), COUNT(*) FILTER (WHERE source_updated_at IS NOT NULL AND TRIM(source_updated_at) = ''),
       COUNT(DISTINCT source_updated_at), COUNT(DISTINCT CASE WHEN TRIM(source_updated_at) <> '' THEN LOWER(TRIM(source_updated_at)) END)
FROM stg_fact_campaign_assignment
