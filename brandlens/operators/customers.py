"""The customer registry: signup checks, registration, contacts and recipients.

Company names match exactly (case-sensitive, untrimmed) everywhere a
registry row is looked up; ``name_key`` (trimmed, lower-cased) is only used
to report near matches and duplicate spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.text import name_key
from brandlens.sinks.tables import materialised

# Field limits of the registry, in characters.
NAME_MAX, MOBILE_MAX, EMAIL_MAX = 100, 20, 100


def customers_named(customers: DataFrame, name: str) -> DataFrame:
    """Registry rows whose name equals ``name`` exactly; pushes down into JDBC and Parquet scans."""
    return customers.where(F.col("name") == F.lit(name))


def validate_signups(signups: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failing check, or null when accepted.

    Required fields reject null and the empty string; lengths count Unicode
    characters and nothing is trimmed; formats are not checked.
    """
    def missing(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    reason = (
        F.when(missing("name"), "missing_name")
        .when(missing("mobile"), "missing_mobile")
        .when(missing("email"), "missing_email")
        .when(F.char_length("name") > NAME_MAX, "name_too_long")
        .when(F.char_length("mobile") > MOBILE_MAX, "mobile_too_long")
        .when(F.char_length("email") > EMAIL_MAX, "email_too_long")
    )
    return signups.withColumn("reject_reason", reason)


def assign_ids(rows: DataFrame, first_id: int, order: list[str]) -> DataFrame:
    """Number rows ``first_id, first_id + 1, ...`` in ``order`` without a single-partition window.

    Rows are range-sorted across partitions; each partition's row count
    (one small row per partition) gives its starting offset, and rows are
    numbered inside their partition.  The offsets table is as small as the
    number of partitions.  The sorted rows are written first, so that both
    uses of their partition ids see the same ones.
    """
    ordered = rows.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialised(ordered, "numbered-rows")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = counts.withColumn(
        "_start", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce(F.col("_start"), F.lit(0)).alias("_start"), "_base")
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn("id", F.lit(first_id) + F.col("_start") + F.col("_mid") - F.col("_base")).drop(
        "_pid", "_mid", "_start", "_base"
    )


def register_customers(registry: DataFrame, signups: DataFrame) -> DataFrame:
    """The registry after appending every accepted signup under a new id.

    Accepted rows keep name, mobile and email exactly; identical double
    submits are each appended.  New ids are consecutive from one above the
    registry's largest id.  ``is_new`` marks the appended rows.
    """
    accepted = validate_signups(signups).where(F.col("reject_reason").isNull()).select("submitted_at", "name", "mobile", "email")
    top = registry.agg(F.max("id").alias("m")).collect()[0]["m"]
    first_id = (top or 0) + 1
    new_rows = assign_ids(accepted, first_id, ["submitted_at", "name", "mobile", "email"]).select(
        F.col("id").cast("long"), "name", "mobile", "email", F.lit(True).alias("is_new")
    )
    return registry.select("id", "name", "mobile", "email", F.lit(False).alias("is_new")).unionByName(new_rows)


def current_contacts(customers: DataFrame) -> DataFrame:
    """One contact per exact name: the email of the greatest id, even when null."""
    return (
        customers.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max(F.struct("id", "email")).alias("c"))
        .select("name", F.col("c.id").alias("id"), F.col("c.email").alias("email"))
    )


def attach_recipient(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``subscriber_id`` and ``recipient`` to every alert; unmatched alerts keep nulls.

    The contacts side has one row per name, so the left join neither drops
    nor repeats alerts.  Spark broadcasts it when its runtime size is small
    and falls back to a sort-merge join otherwise.
    """
    contacts = current_contacts(customers).select(
        F.col("name").alias("_name"), F.col("id").alias("subscriber_id"), F.col("email").alias("recipient")
    )
    return alerts.join(contacts, alerts["company"] == contacts["_name"], "left").drop("_name")


def duplicate_registrations(customers: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased) held by two or more registry rows."""
    return (
        customers.where(F.col("name").isNotNull())
        .groupBy(name_key(F.col("name")).alias("name_key"))
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.count_distinct("name").alias("spellings"),
        )
        .where(F.col("registrations") >= 2)
    )


def unregistered_alert_companies(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Alerted companies that match no registry name exactly, with a near-match flag."""
    names = customers.where(F.col("name").isNotNull()).select(F.col("name").alias("company")).distinct()
    unmatched = alerts.join(names, "company", "left_anti").groupBy("company").agg(F.count(F.lit(1)).alias("alerts"))
    keys = customers.where(F.col("name").isNotNull()).select(name_key(F.col("name")).alias("_key")).distinct()
    return (
        unmatched.join(keys, name_key(F.col("company")) == F.col("_key"), "left")
        .select("company", "alerts", F.col("_key").isNotNull().alias("near_match"))
    )
