"""Erasing the personal data of customers who left long ago, without changing any business figure.

Emails are removed. Prospect keys tie experiment assignments to customers, so
each is replaced by a random one wherever it stands, and the ties stay. The
table of old and new keys exists only while an erasure runs.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnlake.functions import conform as C
from tarnlake.operators.audit import changed_rows
from tarnlake.operators.dedup import left_join_non_null
from tarnlake.plans.refresh import side_by_side
from tarnlake.session import run_folder

CUSTOMERS, ASSIGNMENTS, PAGES = "stg_dim_customer", "stg_fact_campaign_assignment", "raw_page_files"


class ErasureFailed(RuntimeError):
    """Personal data is left, or a business figure changed; the rewritten tables must not be used."""


def long_gone_customers(periods: DataFrame, inactive_since: str) -> DataFrame:
    """Customers with at least one subscription period, all of which ended before ``inactive_since``."""
    ended = F.coalesce(F.col("period_end_timestamp") < F.lit(inactive_since).cast("timestamp"), F.lit(False))
    return periods.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.bool_and(ended).alias("gone")) \
        .where("gone").select(F.col("customer_id").alias("gone_id"))


def _is_json(body: str) -> Column:
    return F.try_parse_json(body).isNotNull()


def page_people(files: DataFrame) -> DataFrame:
    """(s3_key, position, customer_id, email, prospect_key) of every row in the page files that are valid JSON.

    Only rows of the customer table have an email; a row of another table
    names a customer but is no delivery of their data.
    """
    data = F.try_variant_get(F.try_parse_json("body"), "$.response.data", "array<variant>")
    rows = files.select("s3_key", F.posexplode(data).alias("position", "row"))

    def text(name: str) -> Column:
        return F.try_variant_get("row", f"$.{name}", "string")

    is_customer = F.col("s3_key").contains("/dim_customer/") | text("email").isNotNull()
    return rows.select("s3_key", "position", F.when(is_customer, text("customer_id")).alias("customer_id"),
                       text("email").alias("email"), text("prospect_key").alias("prospect_key"))


def marked(rows: DataFrame, gone: DataFrame, new_keys: DataFrame | None) -> DataFrame:
    """``rows`` with ``is_gone`` (a delivery of an erased customer) and ``new_key`` (null: the prospect key stays).

    Assignments have no email, so none of them is a delivery of a customer.
    """
    is_delivery = "email" in rows.columns
    person = C.integer("customer_id", 1, C.BIGINT_MAX) if is_delivery else F.lit(None).cast("bigint")
    out = rows.withColumns({"__person": person, "__key": C.blank_to_null("prospect_key")})
    out = left_join_non_null(out, gone.withColumn("is_gone", F.lit(True)), "__person", "gone_id") if is_delivery \
        else out.withColumn("is_gone", F.lit(None).cast("boolean"))
    if new_keys is not None:
        out = left_join_non_null(out, new_keys, "__key", "old_key")
    return out.withColumn("is_gone", F.coalesce("is_gone", F.lit(False)))


def to_change(rows: DataFrame) -> DataFrame:
    """Marked rows that still hold an erased email or an old key."""
    has_email = F.col("email").isNotNull() if "email" in rows.columns else F.lit(False)
    return rows.where((F.col("is_gone") & has_email) | F.col("new_key").isNotNull())


def without_people(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Marked rows with erased emails null and old keys replaced."""
    values = {"prospect_key": F.coalesce("new_key", "prospect_key")}
    if "email" in columns:
        values["email"] = F.when(~F.col("is_gone"), F.col("email"))
    return rows.withColumns(values).select(*columns)


@F.pandas_udf(StringType())
def edited_pages(bodies: pd.Series, edits: pd.Series) -> pd.Series:
    """Page files with the edits of their rows made; a file that has none (null) stays null."""
    def edit(body, changes):
        if changes is None:
            return None
        page = json.loads(body)
        rows = page["response"]["data"]
        for change in json.loads(changes):
            row = rows[change["position"]]
            if change["is_gone"] and "email" in row:
                row["email"] = None
            if "new_key" in change:
                row["prospect_key"] = change["new_key"]
        return json.dumps(page)

    return pd.Series([edit(body, changes) for body, changes in zip(bodies, edits, strict=True)], dtype=object)


def tainted_files(files: DataFrame, secrets: DataFrame) -> DataFrame:
    """Keys of files that are not valid JSON and hold an erased email or key, as a quoted value or as a word."""
    words = F.array_union(F.split("body", '"'), F.split("body", r"""[\s"'\\,;:<>(){}\[\]]+"""))
    held = files.where(~_is_json("body")).select("s3_key", F.explode(words).alias("word")).select("s3_key", F.trim("word").alias("secret"))
    return held.join(secrets, "secret", "left_semi").select("s3_key").distinct()


def page_edits(files: DataFrame, gone: DataFrame, new_keys: DataFrame) -> DataFrame:
    """The changes that each page file needs, as JSON: at most one entry per row of the page."""
    rows = to_change(marked(page_people(files), gone, new_keys))
    return rows.groupBy("s3_key").agg(F.to_json(F.collect_list(F.struct("position", "is_gone", "new_key"))).alias("edits"))


def erase_customers(before, rebuild, files: DataFrame, out: str, inactive_since: str, report_keys: dict[str, list[str]]) -> DataFrame:
    """Write staging and page files without the personal data of long-gone customers below ``out``.

    ``before`` is the report snapshot of the staging as it is, and ``rebuild``
    makes one of rewritten staging. Returns (table_name, changed_rows). Fails
    if an erased email or key is left, or if one of the reports named in
    ``report_keys`` differs. Page files that change are written anew as JSON,
    their other values as they were; the tables erased from are left alone,
    to be replaced by the written ones and deleted by their owner.
    """
    spark: SparkSession = before.spark
    customers, assignments = before.staging["dim_customer"], before.staging["fact_campaign_assignment"]
    keys_folder = run_folder(spark, "erasure")

    def written(rows: DataFrame, folder: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    try:
        gone = written(long_gone_customers(before["fact_subscription_period"], inactive_since), f"{keys_folder}/customers")
        people = customers.select("customer_id", "email", "prospect_key").unionByName(
            page_people(files).select("customer_id", "email", "prospect_key"))
        theirs = written(marked(people, gone, None).where("is_gone").select(F.col("__key").alias("old_key"), F.trim("email").alias("email")),
                         f"{keys_folder}/people")
        # Random keys are drawn once and written: a task that runs again must not draw others.
        new_keys = written(theirs.where("old_key IS NOT NULL").select("old_key").distinct().withColumn(
            "new_key", F.concat(F.lit("pk_"), F.replace(F.uuid(), F.lit("-"), F.lit("")))), f"{keys_folder}/keys")
        secrets = new_keys.select(F.col("old_key").alias("secret")).unionByName(
            theirs.where("email != ''").select(F.col("email").alias("secret"))).distinct()

        marks = {CUSTOMERS: marked(customers, gone, new_keys), ASSIGNMENTS: marked(assignments, gone, new_keys)}
        edits = page_edits(files, gone, new_keys)
        tainted = tainted_files(files, secrets).withColumn("tainted", F.lit(True))
        to_edit = files.join(edits, "s3_key", "left").join(tainted, "s3_key", "left")
        new_body = F.coalesce(edited_pages(F.when(F.col("edits").isNotNull(), F.col("body")), F.col("edits")), F.col("body"))
        changed = {name: to_change(rows) for name, rows in marks.items()}
        changed[PAGES] = to_edit.where("edits IS NOT NULL OR tainted")
        counts = side_by_side([lambda rows=rows: rows.count() for rows in changed.values()])

        new_customers, new_assignments, new_files = side_by_side([
            lambda: written(without_people(marks[CUSTOMERS], customers.columns), f"{out}/{CUSTOMERS}.parquet"),
            lambda: written(without_people(marks[ASSIGNMENTS], assignments.columns), f"{out}/{ASSIGNMENTS}.parquet"),
            lambda: written(to_edit.select("s3_key", F.when(F.col("tainted"), F.lit("")).otherwise(new_body).alias("body")), f"{out}/{PAGES}.parquet")])

        left = {CUSTOMERS: to_change(marked(new_customers, gone, new_keys)), ASSIGNMENTS: to_change(marked(new_assignments, gone, new_keys)),
                f"{PAGES} (rows)": page_edits(new_files, gone, new_keys), f"{PAGES} (other files)": tainted_files(new_files, secrets)}
        found = [name for name, rows in left.items() if not rows.isEmpty()]
        if found:
            raise ErasureFailed(f"personal data is left in {found}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(keys_folder)  # made above
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    after = rebuild(before.staging | {"dim_customer": new_customers, "fact_campaign_assignment": new_assignments})
    # Typed tables are written as they are first asked for, so that comes before the reports are built side by side.
    _ = before["reporting_cutoff"], after["reporting_cutoff"], after.ledger
    differ = side_by_side([lambda name=name, keys=keys: None if changed_rows(before.report(name), after.report(name), keys).isEmpty() else name
                           for name, keys in report_keys.items()])
    if any(differ):
        raise ErasureFailed(f"reports changed: {[name for name in differ if name]}")
    return spark.createDataFrame(list(zip(changed, counts, strict=True)), "table_name string, changed_rows bigint")
