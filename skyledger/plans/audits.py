"""Audits of supplier feeds and their validation results. ``tables`` is the archive directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, DATASETS, ROUTE, Dataset
from skyledger.functions.text import (
    NULL_MARKER,
    is_blank,
    is_hollow,
    matching_column_names,
)
from skyledger.operators.joins import join_dimension
from skyledger.operators.quality import REJECT_REASON_COLUMN, is_valid, reject_reason
from skyledger.operators.unions import union_dataset_reports
from skyledger.sources.archive import ARRIVAL_PRECEDENCE, Archive, with_load_date
from skyledger.sources.scratch import materialize

# Number of preceding deliveries in the rolling baseline. No alert is raised until the baseline is full.
BASELINE_DELIVERIES = 4
# Alert when the row count deviates from the baseline, or the reject rate exceeds it, by more than this factor.
ALERT_FACTOR = 2


def reconcile(feed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows read, rejects by reason, valid rows and distinct valid keys for each delivery."""
    reason = F.col(REJECT_REASON_COLUMN)
    return (
        feed_df.withColumn(REJECT_REASON_COLUMN, reject_reason(feed_df, dataset))
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("rows_read"),
            *[
                F.count_if(reason == name).alias(name)
                for name in ("null_key", "negative_key", "null_required")
            ],
            F.count_if(reason.isNull()).alias("good_rows"),
            F.count_distinct(
                *[F.when(reason.isNull(), F.col(name)) for name in dataset.key]
            ).alias("good_keys"),
        )
    )


def reconcile_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile row counts for every delivery of every dataset. Each row is valid or rejected for one reason."""
    archive = Archive(spark, tables)
    return union_dataset_reports(
        DATASETS, lambda dataset: reconcile(archive.feed(dataset), dataset)
    )


def flag_delivery_anomalies(totals_df: DataFrame) -> DataFrame:
    """Add baseline metrics and an ``alert`` based on each delivery's ``rows_read`` and ``rejected_rows``.

    The alert is the first of ``too_small``, ``too_large`` and ``many_rejects`` that applies, otherwise null. The
    baseline row count is a median, so a single full resend does not make subsequent deliveries look small.
    """
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy("batch_date")
        .rowsBetween(-BASELINE_DELIVERIES, -1)
    )
    row_count = F.col("rows_read")
    rejected_count = F.col("rejected_rows")
    has_baseline = F.count("*").over(baseline_window) == BASELINE_DELIVERIES
    baseline_row_count = F.when(
        has_baseline, F.percentile(row_count, 0.5).over(baseline_window)
    )
    baseline_reject_rate = F.when(
        has_baseline,
        F.sum(rejected_count).over(baseline_window)
        / F.sum(row_count).over(baseline_window),
    )
    alert = (
        F.when(row_count * ALERT_FACTOR < baseline_row_count, "too_small")
        .when(row_count > ALERT_FACTOR * baseline_row_count, "too_large")
        .when(
            rejected_count / row_count > ALERT_FACTOR * baseline_reject_rate,
            "many_rejects",
        )
    )
    return totals_df.withColumns(
        {
            "usual_rows": baseline_row_count,
            "usual_reject_rate": baseline_reject_rate,
            "alert": alert,
        }
    )


def delivery_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect truncated or corrupt deliveries by comparing row counts and reject rates with a rolling baseline."""
    archive = Archive(spark, tables)

    def compute_delivery_totals(dataset: Dataset) -> DataFrame:
        feed_df = archive.feed(dataset)
        rejected_count = F.count_if(~is_valid(feed_df, dataset))
        return feed_df.groupBy("batch_date").agg(
            F.count("*").alias("rows_read"), rejected_count.alias("rejected_rows")
        )

    return flag_delivery_anomalies(
        union_dataset_reports(DATASETS, compute_delivery_totals)
    )


def profile_feed_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every text column in the feeds for nulls, null markers, blanks, cardinality and maximum length.

    Pre-aggregating by value gives exact distinct counts, distributes each column across all tasks, and
    evaluates each distinct value only once.
    """
    archive = Archive(spark, tables)

    def unpivot_text_columns(dataset: Dataset) -> DataFrame:
        return archive.feed(dataset).unpivot(
            [], dataset.text_columns, "column_name", "value"
        )

    def build_zero_counts(dataset: Dataset) -> DataFrame:
        """Build a zero-count row per text column so that empty feeds still appear in the profile."""
        return spark.sql("SELECT 0 AS count").withColumn(
            "column_name", F.explode(F.lit(dataset.text_columns))
        )

    value = F.col("value")
    conditions = {
        "null_rows": value.isNull(),
        "marked_rows": value == NULL_MARKER,
        "blank_rows": is_blank(value),
    }
    return (
        union_dataset_reports(DATASETS, unpivot_text_columns)
        .groupBy("dataset", "column_name", "value")
        .count()
        .unionByName(
            union_dataset_reports(DATASETS, build_zero_counts), allowMissingColumns=True
        )
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def route_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find route keys with conflicting values within one delivery, which the load date cannot resolve.

    Most keys occur once per delivery. A first pass over only hashes and record ids filters those out, and the
    remaining rows are compared by value. A hash collision only causes an unnecessary comparison.
    """
    group_columns = ("batch_date", *ROUTE.key)
    routes_df = (
        Archive(spark, tables).valid(ROUTE).withColumnRenamed("load_date", "batch_date")
    )
    routes_df = routes_df.withColumn("group_hash", F.xxhash64(*group_columns))
    duplicate_flags_df = routes_df.groupBy("group_hash").agg(
        (F.min("record_id") < F.max("record_id")).alias("several")
    )
    return (
        join_dimension(
            routes_df,
            materialize(duplicate_flags_df.filter("several")),
            "group_hash",
            "semi",
        )
        .groupBy(*group_columns, *ROUTE.attributes)
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.max("record_id").alias("last_record_id"),
        )
        # Rows sharing a record_id are duplicates of the same variant, so the distinct counts can be summed.
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("variants"),
            F.sum("records").alias("records"),
            F.max("last_record_id").alias("last_record_id"),
        )
        .filter(F.col("variants") > 1)
    )


def quarantine_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Report the outcome for each airline that has a quarantined record.

    The outcome is ``repaired`` if the latest record is valid, ``outdated`` if the gold record is older than a
    rejected one, and ``never_loaded`` if no record was valid. Records without a valid id are excluded.
    """
    feed_df = with_load_date(Archive(spark, tables).feed(AIRLINE))
    passes_rules = is_valid(feed_df, AIRLINE)
    arrival_order = F.struct(*ARRIVAL_PRECEDENCE.columns)
    outcome = (
        F.when(F.isnull("last_good"), "never_loaded")
        .when(F.col("last_good") > F.col("last_bad"), "repaired")
        .otherwise("outdated")
    )
    return (
        feed_df.filter(is_valid(feed_df, AIRLINE.requiring()))
        .groupBy("airline_id")
        .agg(
            F.count_distinct(F.when(~passes_rules, F.col("record_id"))).alias(
                "rejected_records"
            ),
            F.max(F.when(~passes_rules, arrival_order)).alias("last_bad"),
            F.max(F.when(passes_rules, arrival_order)).alias("last_good"),
        )
        .filter(F.col("rejected_records") > 0)
        .select(
            "airline_id",
            "rejected_records",
            F.col("last_bad.load_date").alias("last_rejected"),
            F.col("last_good.load_date").alias("gold_load_date"),
            outcome.alias("outcome"),
        )
    )


def gold_missing_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Find gold airlines that passed validation only because null markers and blanks count as non-null.

    ``fallback_record_id`` identifies the airline's latest record with real values in all required columns, if any.
    """
    arrival_if_complete = F.when(
        F.isnull("hollow_columns"), F.struct(*ARRIVAL_PRECEDENCE.columns)
    )
    return (
        Archive(spark, tables)
        .valid(AIRLINE)
        .withColumn(
            "hollow_columns", matching_column_names(AIRLINE.required, is_hollow)
        )
        .groupBy("airline_id")
        .agg(
            F.max(F.struct(*ARRIVAL_PRECEDENCE.columns, "hollow_columns")).alias(
                "gold"
            ),
            F.max(arrival_if_complete).alias("fallback"),
        )
        .filter(F.isnotnull("gold.hollow_columns"))
        .select(
            "airline_id",
            "gold.record_id",
            "gold.load_date",
            "gold.hollow_columns",
            F.col("fallback.record_id").alias("fallback_record_id"),
        )
    )
