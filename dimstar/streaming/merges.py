"""Micro-batch merges that keep the order accumulating snapshot and the
type 2 customer history current from streamed change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.operators.changes import effective_changes
from dimstar.operators.keys import assign_keys
from dimstar.operators.scd import scd2_versions
from dimstar.plans import customers, orders
from dimstar.session import ensure_utc
from dimstar.sources import FEED_SCHEMAS, Warehouse
from dimstar.streaming.common import file_stream, once_per_batch, run_available
from dimstar.streaming.ingest import append_new_keys


def order_fulfilment_stream(spark: SparkSession, feed_dir: str, order_headers: DataFrame,
                            warehouse: Warehouse | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``fact_order_fulfilment`` current from the milestone feed.

    Each micro-batch is merged with the same rules as the batch load:
    milestones of orders not yet opened are held until their ordered event
    arrives, and replaying a batch changes nothing.
    """
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    stream = file_stream(spark, feed_dir, FEED_SCHEMAS["order_events"], files_per_batch)

    def apply(batch: DataFrame, _id: int) -> None:
        orders.merge_event_batch(wh, orders.clean_events(batch))

    run_available(stream.writeStream.foreachBatch(once_per_batch(wh, "order_fulfilment", apply)),
                  wh, "order_fulfilment")
    return orders.publish_snapshot(wh, order_headers)


HISTORY_COLUMNS = ["customer_id", "city", "state", "segment", "loyalty_tier", "valid_from", "valid_to", "is_current"]
LOG, HISTORY = "customer_changes_log", "customer_history_versions"


def customer_history_stream(spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None,
                            files_per_batch: int | None = None, buckets: int = 16) -> DataFrame:
    """Maintain the type 2 customer history from the change feed read as a stream.

    Every micro-batch appends its new changes to a change log and rebuilds
    the versions of only the customers it touched, from all their logged
    changes, so a change that arrives late splits or shifts intervals as if
    it had arrived in time. Versions are stored in customer buckets, and a
    batch overwrites just the buckets of its customers. Surrogate keys number
    all versions in (customer, valid_from) order and are assigned when the
    history is read.
    """
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    stream = file_stream(spark, feed_dir, FEED_SCHEMAS["customer_changes"], files_per_batch)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")

    def apply(batch: DataFrame, _id: int) -> None:
        append_new_keys(wh, LOG, batch.withColumn("bucket", bucket), "change_id")
        touched = batch.select("customer_id").distinct().withColumn("bucket", bucket)
        wh.checkpoint_dir()
        touched = touched.checkpoint(eager=True)
        log = wh.read(LOG).join(touched.select("customer_id"), "customer_id", "left_semi")
        rebuilt = scd2_versions(effective_changes(log, customers.KEY, "change_id", "changed_at"),
                                customers.KEY, customers.ORDER, customers.OP, customers.TRACKED)
        rebuilt = rebuilt.withColumn("bucket", bucket)
        if wh.exists(HISTORY):
            kept = (wh.read(HISTORY).join(touched.select("bucket").distinct(), "bucket", "left_semi")
                    .join(touched.select("customer_id"), "customer_id", "left_anti"))
            rebuilt = kept.unionByName(rebuilt.select(*kept.columns))
            wh.overwrite_partitions(HISTORY, rebuilt, ["bucket"], operation="MERGE", emptied=touched)
        else:
            wh.replace(HISTORY, rebuilt, partition_by=["bucket"])

    run_available(stream.writeStream.foreachBatch(once_per_batch(wh, "customer_history", apply)),
                  wh, "customer_history")
    history = wh.read(HISTORY).select(*HISTORY_COLUMNS)
    keyed = assign_keys(history, "customer_key", ["customer_id", "valid_from"])
    return keyed.select("customer_key", *HISTORY_COLUMNS)
