"""Incremental deliveries: exactly-once ledger, versioned upserts and delivery audits.

A delivered record carries RECORD_ID, BATCH_ID and RECEIVED_AT before a raw feed row.
Copies of a record are identical, so deduplicating by RECORD_ID keeps any copy. A record
applies to the key (TICKER, INDEXNAME, DURATION, parsed period end) when all four are
non-null; versions of a key win by RECEIVED_AT, then by the larger RECORD_ID, never by
arrival order, so applying deliveries again, in another order or in other batches gives
the same feed.

A stored feed keeps two version columns, ``_received_at`` and ``_record_id``, on rows that
came from deliveries (null on base rows), so a later merge can tell whether a record is
newer than the row it would replace.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodcast.functions.parse import parse_amount, parse_period_end
from periodcast.spec import (
    CUMULATIVEVALUE,
    DURATION,
    FEED_COLUMNS,
    INDEXNAME,
    PERIODEND,
    SERIES_KEYS,
    TICKER,
    VALUE,
)

MERGE_KEY = (TICKER, INDEXNAME, DURATION, "PERIODEND_DATE")
VERSION_COLUMNS = ("_received_at", "_record_id")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col.cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def distinct_records(deliveries: DataFrame) -> DataFrame:
    """One row per RECORD_ID. Copies are identical, so this is a partial aggregate that
    collapses copies on the map side before anything is shuffled."""
    return deliveries.dropDuplicates(["RECORD_ID"])


def complete_key() -> Column:
    return (
        F.col(TICKER).isNotNull()
        & F.col(INDEXNAME).isNotNull()
        & F.col(DURATION).isNotNull()
        & F.col("PERIODEND_DATE").isNotNull()
    )


def ledger_rows(deliveries: DataFrame) -> DataFrame:
    """Distinct records with all thirteen delivered columns, PERIODEND_DATE and
    ``mergeable`` (a complete key)."""
    records = distinct_records(deliveries).withColumn("PERIODEND_DATE", parse_period_end(PERIODEND))
    return records.withColumn("mergeable", complete_key())


def latest_records(records: DataFrame) -> DataFrame:
    """Of the distinct records with a complete key, those at the latest period end of their series and label.

    The rows kept of two sets together are those kept of what each set keeps, so they can be gathered
    in steps, in any order and more than once.
    """
    key = [TICKER, INDEXNAME, DURATION]
    complete = records.where(complete_key())
    ends = complete.groupBy(*key).agg(F.max("PERIODEND_DATE").alias("_latest"))
    at_end = complete.join(ends, key).where(F.col("PERIODEND_DATE") == F.col("_latest"))
    return at_end.select(*key, "PERIODEND_DATE", "RECEIVED_AT", "RECORD_ID", VALUE, CUMULATIVEVALUE)


def within_ends(keys: DataFrame) -> Column:
    """Whether a row's period end lies between the first and the last of ``keys``, never null.

    Other rows match none of the keys, so a join with them need not shuffle these.
    """
    first, last = keys.agg(F.min("PERIODEND_DATE"), F.max("PERIODEND_DATE")).first()
    return F.coalesce(F.col("PERIODEND_DATE").between(F.lit(first), F.lit(last)), F.lit(False))


def keyed_feed(feed: DataFrame) -> DataFrame:
    """A feed (base or stored) with its parsed key and version columns."""
    out = feed if "PERIODEND_DATE" in feed.columns else feed.withColumn("PERIODEND_DATE", parse_period_end(PERIODEND))
    for name, dtype in (("_received_at", "timestamp"), ("_record_id", "bigint")):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def merge_deliveries(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Apply delivered records to a stored feed; returns the new stored feed.

    Per complete key, the candidates are the key's delivered rows already stored and the
    new records; the latest version wins, appears once and replaces every stored row with
    that key. Stored rows whose key has no delivery, or is incomplete, stay unchanged,
    repeats included. The output keeps the ten feed columns, PERIODEND_DATE and the
    version columns. The top-1 per key is planned as a per-group limit, applied on each
    task before the shuffle as well as after it.
    """
    incoming = (
        ledger_rows(records)
        .where(F.col("mergeable"))
        .select(
            *FEED_COLUMNS,
            "PERIODEND_DATE",
            F.col("RECEIVED_AT").alias("_received_at"),
            F.col("RECORD_ID").alias("_record_id"),
        )
    )
    return merge_versions(keyed_feed(stored), incoming)


def merge_versions(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """The merge of :func:`merge_deliveries` for delivered rows that have their parsed key and version columns."""
    cols = [*FEED_COLUMNS, "PERIODEND_DATE", *VERSION_COLUMNS]
    candidates = base.where(F.col("_record_id").isNotNull()).select(*cols).unionByName(incoming.select(*cols))
    newest = Window.partitionBy(*MERGE_KEY).orderBy(F.col("_received_at").desc(), F.col("_record_id").desc())
    winners = candidates.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")
    kept = base.select(*cols).join(winners.select(*MERGE_KEY), list(MERGE_KEY), "left_anti")
    return kept.select(*cols).unionByName(winners.select(*cols))


def feed_view(stored: DataFrame) -> DataFrame:
    """The ten feed columns of a stored feed."""
    return stored.select(*FEED_COLUMNS)


def upsert_merge(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The period feed after applying every delivered record (ten text columns)."""
    return feed_view(merge_deliveries(feed, deliveries))


def point_in_time(feed: DataFrame, deliveries: DataFrame, as_of) -> DataFrame:
    """The period feed as known at ``as_of``: only records received at or before it apply.

    ``as_of`` is a datetime or ISO text; without a zone it is in UTC, whatever the session's zone.
    """
    moment = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    moment = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    known = deliveries.where(F.col("RECEIVED_AT") <= F.lit(moment))
    return upsert_merge(feed, known)


def touched_series(deliveries: DataFrame) -> DataFrame:
    """Distinct series named by a delivered record with a complete key."""
    return ledger_rows(deliveries).where(F.col("mergeable")).select(*SERIES_KEYS).distinct()


def restatement_audit(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered keys that restate a value: two or more records, or one record and at
    least one base feed row. first_value is the earliest record's (ties to the smaller id),
    last_value the merge winner's."""
    records = ledger_rows(deliveries).where(F.col("mergeable")).withColumn("_v", parse_amount(VALUE))
    version = F.struct(F.col("RECEIVED_AT").alias("t"), F.col("RECORD_ID").alias("id"), F.col("_v").alias("v"))
    per_key = records.groupBy(*MERGE_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("RECEIVED_AT").alias("first_received"),
        F.max("RECEIVED_AT").alias("last_received"),
        F.min(version).alias("_first"),
        F.max(version).alias("_last"),
    )
    base = (
        feed.withColumn("PERIODEND_DATE", parse_period_end(PERIODEND))
        .where(complete_key())
        .groupBy(*MERGE_KEY)
        .agg(F.count(F.lit(1)).alias("base_rows"))
    )
    joined = per_key.join(base, list(MERGE_KEY), "left").withColumn(
        "base_rows", F.coalesce(F.col("base_rows"), F.lit(0)).cast("long")
    )
    restated = joined.where((F.col("versions") >= 2) | (F.col("base_rows") >= 1))
    return restated.select(
        *MERGE_KEY,
        "versions",
        "base_rows",
        "first_received",
        "last_received",
        F.col("_first.v").alias("first_value"),
        F.col("_last.v").alias("last_value"),
        (F.col("_last.v") - F.col("_first.v")).alias("change"),
    )


def late_delivery_audit(deliveries: DataFrame, late_days: int = 30) -> DataFrame:
    """Per UTC receipt date: records, undated records, records more than ``late_days`` after
    their period end, and the greatest lateness in days."""
    records = ledger_rows(deliveries).withColumns(
        {"receipt_date": utc_date("RECEIVED_AT")}
    ).withColumn("_late", F.datediff("receipt_date", "PERIODEND_DATE"))
    return records.groupBy("receipt_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("PERIODEND_DATE").isNull(), F.lit(1))).alias("undated_records"),
        F.count(F.when(F.col("_late") > late_days, F.lit(1))).alias("late_records"),
        F.max("_late").cast("int").alias("max_lateness_days"),
    )


def delivery_batch_summary(deliveries: DataFrame) -> DataFrame:
    """Per batch: arrival time, distinct records, redelivered copies, series touched and
    the span of parsed period ends."""
    raw_rows = deliveries.groupBy("BATCH_ID").agg(F.count(F.lit(1)).alias("_rows"))
    records = ledger_rows(deliveries)
    per_batch = records.groupBy("BATCH_ID").agg(
        F.max("RECEIVED_AT").alias("RECEIVED_AT"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(TICKER, INDEXNAME).alias("series"),
        F.min("PERIODEND_DATE").alias("first_end"),
        F.max("PERIODEND_DATE").alias("last_end"),
    )
    return per_batch.join(raw_rows, "BATCH_ID").select(
        "BATCH_ID",
        "RECEIVED_AT",
        "records",
        (F.col("_rows") - F.col("records")).alias("copies"),
        "series",
        "first_end",
        "last_end",
    )
