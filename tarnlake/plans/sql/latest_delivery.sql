-- Winning payment delivery per trimmed payment id: newest ingestion time,
-- then extraction time, then numeric raw id (-1 when not all digits).
WITH conformed AS (
    SELECT
        NULLIF(TRIM(payment_id), '') AS payment_id,
        _raw_row_id,
        CASE
            WHEN regexp_full_match(TRIM(ingested_at),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
            THEN TRY_CAST(TRIM(ingested_at) AS TIMESTAMPTZ)
        END AS ingested_at,
        extracted_at,
        CASE WHEN regexp_full_match(_raw_row_id, '[0-9]+') THEN TRY_CAST(_raw_row_id AS DECIMAL(38,0))
             ELSE -1 END AS raw_order
    FROM stg_fact_payment
), ranked AS (
    SELECT *,
        ROW_NUMBER() OVER (PARTITION BY payment_id
                           ORDER BY ingested_at DESC NULLS LAST, extracted_at DESC, raw_order DESC) AS rn,
        COUNT(*) OVER (PARTITION BY payment_id) AS deliveries
    FROM conformed
    WHERE payment_id IS NOT NULL
)
SELECT payment_id, _raw_row_id AS selected_raw_row_id, CAST(deliveries AS BIGINT) AS deliveries
FROM ranked
WHERE rn = 1
