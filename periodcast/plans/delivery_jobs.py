"""Batch jobs that apply deliveries to a stored feed, account for every record, and take deliveries back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodcast.functions.calendar import utc_moment
from periodcast.functions.parse import parse_amount
from periodcast.operators.deliveries import MERGE_KEY, keyed_feed, ledger_rows, merge_deliveries, utc_date, within_ends
from periodcast.plans import stores
from periodcast.plans.jobs import write_table
from periodcast.sources.scratch import checkpoint_root
from periodcast.spec import SERIES_KEYS
from periodcast.streaming.deliveries import append_new_records


def delivery_outcomes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """What becomes of each record when ``records`` (ledger rows) are merged into a stored feed.

    ``set_aside`` lacks a complete key; ``superseded`` loses its key to another record, delivered
    now or before; ``updated`` replaces ``replaced_rows`` stored rows; ``inserted`` brings a new key.
    """
    version = F.struct(F.col("RECEIVED_AT").alias("at"), F.col("RECORD_ID").alias("id"))
    newest = records.where("mergeable").groupBy(*MERGE_KEY).agg(F.max(version).alias("_newest"))
    held = stored.groupBy(*MERGE_KEY).agg(
        F.count("*").alias("_held"),
        F.max(F.when(F.col("_record_id").isNotNull(), F.struct(F.col("_received_at").alias("at"), F.col("_record_id").alias("id")))).alias("_stored"),
    )
    judged = records.join(newest.join(held, list(MERGE_KEY), "left"), list(MERGE_KEY), "left")
    wins = (version == F.col("_newest")) & F.coalesce(version >= F.col("_stored"), F.lit(True))
    outcome = (
        F.when(~F.col("mergeable"), "set_aside").when(~wins, "superseded").when(F.col("_held") > 0, "updated").otherwise("inserted")
    )
    return judged.select("RECORD_ID", "BATCH_ID", "RECEIVED_AT", outcome.alias("outcome"), "_held").select(
        "RECORD_ID", "BATCH_ID", "RECEIVED_AT", "outcome",
        F.when(F.col("outcome") == "updated", F.col("_held")).otherwise(0).cast("long").alias("replaced_rows"),
    )


def run_deliveries(
    spark: SparkSession, feed_store: str, deliveries: DataFrame, quarantine: str, log: str, label: str | None = None
) -> None:
    """Apply ``deliveries`` to the stored feed at ``feed_store``.

    Records without a complete key, or with another label than ``label`` where one is given, go to
    the ``quarantine`` table with all their columns. The ``log`` table gets each record's outcome. Both
    take a record once, and are written before the feed, so a rerun after a stop completes them
    and changes nothing else.
    """
    fits = F.lit(True) if label is None else F.coalesce(F.col("DURATION") == label, F.lit(False))
    records = ledger_rows(deliveries).withColumn("mergeable", F.col("mergeable") & fits)
    append_new_records(spark, records.where("not mergeable").select(*deliveries.columns), quarantine)
    series = records.where("mergeable").select(*SERIES_KEYS).distinct()
    append_new_records(spark, delivery_outcomes(stores.read_series(spark, feed_store, series), records), log)
    stores.apply_to_feed_store(spark, feed_store, deliveries.where(fits))


def apply_by_month(spark: SparkSession, feed_store: str, deliveries: DataFrame) -> None:
    """Merge deliveries by UTC calendar month of receipt, oldest first; each month makes a version of the store.

    Only records received after those merged so far count, so a later run takes up where this one
    ended, after a stop too.
    """
    merged_until = stores.history(spark, feed_store)[-1][2]
    new = deliveries if merged_until is None else deliveries.where(F.col("RECEIVED_AT") > F.lit(merged_until))
    received = F.unix_micros("RECEIVED_AT")
    months = new.where("RECEIVED_AT is not null").groupBy(F.trunc(utc_date("RECEIVED_AT"), "month").alias("month"))
    spans = months.agg(F.min(received).alias("first"), F.max(received).alias("last")).orderBy("month").select("first", "last").collect()
    for first, last in (map(utc_moment, span) for span in spans):
        stores.apply_to_feed_store(spark, feed_store, new.where(F.col("RECEIVED_AT").between(first, last)), last)


def version_summary(spark: SparkSession, feed_store: str) -> DataFrame:
    """Rows and total value of each readable version of a stored feed, with the time up to which deliveries are merged."""
    summaries = [
        stores.read_versions(spark, feed_store, number).agg(F.count("*").alias("feed_rows"), F.sum(parse_amount("VALUE")).alias("value_total"))
        .select(F.lit(place).alias("version"), F.lit(received).cast("timestamp").alias("last_received"), "feed_rows", "value_total")
        for place, number, received in stores.history(spark, feed_store)
    ]
    whole = summaries[0]
    for summary in summaries[1:]:
        whole = whole.unionByName(summary)
    return whole


def withdraw_deliveries(
    spark: SparkSession, feed_store: str, daily_store: str, feed: DataFrame, deliveries: DataFrame, start: datetime, end: datetime, log: str
) -> None:
    """Take the records received from ``start`` until before ``end`` (UTC if they name no zone) back out of a stored feed.

    ``feed`` is the feed before all deliveries and ``deliveries`` holds all records applied so far. Each
    key that a withdrawn record has won gets what it would have had without them: the version of another
    record, the rows of ``feed``, or nothing. The ``log`` table says which. The day-level store follows for
    these series alone. The store remembers the span, so later copies of these records are not applied.

    The log is worked out from the two tables and not from the store, so a rerun after a stop completes
    the work, and another rerun changes nothing.
    """
    checkpoint_root(spark)
    start, end = (moment if moment.tzinfo else moment.replace(tzinfo=UTC) for moment in (start, end))
    withdrawn = (F.col("RECEIVED_AT") >= F.lit(start)) & (F.col("RECEIVED_AT") < F.lit(end))
    earlier = [span for span in stores.withdrawn_spans(spark, feed_store) if span != (start, end)]
    records = ledger_rows(deliveries.where(stores.outside(earlier))).where("mergeable")
    version = F.struct(F.col("RECEIVED_AT").alias("at"), F.col("RECORD_ID").alias("id"))
    won = records.groupBy(*MERGE_KEY).agg(F.max(version).alias("won"))
    lost = won.withColumn("RECEIVED_AT", F.col("won.at")).where(withdrawn).select(*MERGE_KEY, F.col("won.id").alias("withdrawn_id")).checkpoint()
    keys = lost.select(*MERGE_KEY)
    before = keyed_feed(feed).where(within_ends(keys)).join(keys, list(MERGE_KEY), "left_semi")
    others = records.where(~withdrawn).join(keys, list(MERGE_KEY), "left_semi").select(deliveries.columns)
    restored = merge_deliveries(before, others).checkpoint()

    counted = restored.groupBy(*MERGE_KEY).agg(F.max("_record_id").alias("restored_id"), F.count("*").alias("restored_rows"))
    outcome = F.when(F.col("restored_id").isNotNull(), "other_version").when(F.col("restored_rows") > 0, "base_rows").otherwise("removed")
    listed = lost.join(counted, list(MERGE_KEY), "left").select(
        *MERGE_KEY, "withdrawn_id", outcome.alias("outcome"), "restored_id", F.coalesce("restored_rows", F.lit(0)).cast("long").alias("restored_rows")
    )
    write_table(listed, log)
    if (start, end) not in stores.withdrawn_spans(spark, feed_store):
        stores.replace_keys(spark, feed_store, keys, restored, start, end)
    stores.refresh_daily_store(spark, daily_store, feed_store, keys.select(*SERIES_KEYS).distinct())
