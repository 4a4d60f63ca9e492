"""Names, column contracts and domain constants of the source tables.

Staging keeps every delivered source row as text. Each staging table starts
with ``_raw_row_id`` and ``_generated_for_date``, continues with the business
columns below (in source order) and ends with eight lineage columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnlake.session import configure

# The seven source tables in load order.
SOURCE_TABLES = (
    "dim_plan",
    "dim_campaign",
    "dim_customer",
    "fact_subscription_period",
    "fact_payment",
    "fact_campaign_daily",
    "fact_campaign_assignment",
)

# Business columns of each source table, in source order.
BUSINESS_COLUMNS = {
    "dim_plan": [
        "plan_id", "plan_name", "monthly_price", "estimated_monthly_variable_cost",
        "weekly_recorded_lesson_limit", "private_sessions_per_month", "is_paid_plan",
    ],
    "dim_campaign": [
        "campaign_id", "campaign_name", "channel", "objective", "primary_conversion_event",
        "active_start_date", "active_end_date", "default_treatment_share", "is_evergreen",
    ],
    "dim_customer": [
        "customer_id", "prospect_key", "email", "signup_timestamp", "state",
        "experience_level", "initial_acquisition_channel", "first_campaign_id",
        "source_updated_at",
    ],
    "fact_subscription_period": [
        "subscription_period_id", "customer_id", "plan_id", "period_start_timestamp",
        "period_end_timestamp", "end_reason", "source_updated_at",
    ],
    "fact_payment": [
        "payment_id", "subscription_period_id", "customer_id", "payment_timestamp", "amount",
        "payment_type", "payment_status", "attempt_number", "ingested_at",
    ],
    "fact_campaign_daily": [
        "metric_date", "campaign_id", "impressions", "clicks", "spend",
        "platform_attributed_conversions", "ingested_at",
    ],
    "fact_campaign_assignment": [
        "assignment_id", "campaign_id", "measurement_window_id", "prospect_key", "customer_id",
        "assignment_arm", "assigned_at", "first_exposed_at", "source_updated_at",
    ],
}

# Columns a page row may omit without being rejected.
OPTIONAL_COLUMNS = {"dim_campaign": {"primary_conversion_event"}}

# Raw business key columns per table, as delivered.
RAW_KEYS = {
    "dim_plan": ["plan_id"],
    "dim_campaign": ["campaign_id"],
    "dim_customer": ["customer_id"],
    "fact_subscription_period": ["subscription_period_id"],
    "fact_payment": ["payment_id"],
    "fact_campaign_daily": ["metric_date", "campaign_id"],
    "fact_campaign_assignment": ["assignment_id"],
}

LINEAGE_COLUMNS = [
    "source_s3_key", "source_run_id", "source_load_type", "source_page_number",
    "source_cursor_start", "source_cursor_end", "extracted_at", "loaded_at",
]

LINEAGE_TYPES = {
    "source_s3_key": "string", "source_run_id": "string", "source_load_type": "string",
    "source_page_number": "int", "source_cursor_start": "bigint", "source_cursor_end": "bigint",
    "extracted_at": "timestamp", "loaded_at": "timestamp",
}

MANIFEST_COLUMNS = [
    "source_s3_key", "table_name", "source_load_type", "source_run_id", "source_page_number",
    "source_cursor_start", "source_cursor_end", "source_row_count", "source_has_more",
    "extracted_at", "loaded_at",
]

MANIFEST_TYPES = {
    "source_s3_key": "string", "table_name": "string", "source_load_type": "string",
    "source_run_id": "string", "source_page_number": "int", "source_cursor_start": "bigint",
    "source_cursor_end": "bigint", "source_row_count": "int", "source_has_more": "boolean",
    "extracted_at": "timestamp", "loaded_at": "timestamp",
}

# Allowed category labels, lower case.
CHANNELS = ["email", "paid search", "paid social"]
OBJECTIVES = ["acquisition", "free-to-paid conversion"]
CONVERSION_EVENTS = ["registration", "first_paid_start"]
EXPERIENCE_LEVELS = ["beginner", "intermediate", "advanced"]
ACQUISITION_CHANNELS = ["organic", "paid search", "paid social"]
END_REASONS = ["cancellation", "downgrade", "move to free", "upgrade"]
PAYMENT_TYPES = ["initial", "renewal", "retry", "refund"]
PAYMENT_STATUSES = ["failed", "succeeded"]
ASSIGNMENT_ARMS = ["treatment", "holdout"]

# Conversion event implied by a campaign objective when none is delivered.
OBJECTIVE_EVENT = {"acquisition": "registration", "free-to-paid conversion": "first_paid_start"}

# Segment columns carried by customer-level reports.
SEGMENTS = ["initial_acquisition_channel", "first_campaign_id", "state", "experience_level"]

UNKNOWN_CAMPAIGN_ID = -1


def staging_columns(table: str) -> list[str]:
    """Column order of a staging table."""
    return ["_raw_row_id", "_generated_for_date", *BUSINESS_COLUMNS[table], *LINEAGE_COLUMNS]


def staging_types(table: str) -> list[tuple[str, str]]:
    """(column, Spark type) pairs of a staging table; business columns are text."""
    text = ["_raw_row_id", "_generated_for_date", *BUSINESS_COLUMNS[table]]
    return [(c, "string") for c in text] + [(c, LINEAGE_TYPES[c]) for c in LINEAGE_COLUMNS]


def staging_ddl(table: str) -> str:
    """DDL schema string of a staging table."""
    return ", ".join(f"`{c}` {t}" for c, t in staging_types(table))


def manifest_ddl() -> str:
    return ", ".join(f"`{c}` {MANIFEST_TYPES[c]}" for c in MANIFEST_COLUMNS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``, with the session set to UTC as every job needs it."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_staging(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read staging table ``stg_<table>`` with its declared column order and types."""
    df = read_table(spark, folder, f"stg_{table}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in staging_types(table)])


def read_all_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_staging(spark, folder, t) for t in SOURCE_TABLES}


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "etl_loaded_object")
    return df.select(*[F.col(c).cast(MANIFEST_TYPES[c]).alias(c) for c in MANIFEST_COLUMNS])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The page archive listing: one row per object key with its text body."""
    return read_table(spark, folder, "raw_page_files").select("s3_key", "body")
