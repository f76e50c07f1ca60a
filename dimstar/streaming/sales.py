"""Streaming hourly sales per store with a lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import clean_code
from dimstar.plans.cleansing import product_codes, store_codes
from dimstar.session import ensure_utc
from dimstar.sources import FEED_SCHEMAS, Warehouse
from dimstar.streaming.common import STATE_BATCH_BYTES, file_stream, once_per_batch, run_available
from dimstar.streaming.ingest import append_new_keys

WINDOW_COLUMNS = ["store_code", "window_start", "lines", "revenue"]


def _cleaned(stream: DataFrame) -> DataFrame:
    return (stream.filter(F.col("quantity").isNotNull())
            .withColumn("product_code", clean_code("product_code"))
            .withColumn("store_code", clean_code("store_code")))


def hourly_store_sales_stream(spark: SparkSession, feed_dir: str, products: DataFrame, stores: DataFrame,
                              warehouse: Warehouse | None = None, lateness_hours: int = 48,
                              files_per_batch: int | None = None) -> DataFrame:
    """Hourly lines and revenue per store from the till feed read as a stream.

    A line is on time when it was loaded at most ``lateness_hours`` after the
    sale. On-time lines feed an hourly window aggregation with a watermark of
    the same delay on ``sold_at``, written in append mode, so every window is
    emitted once, when it is final. Because the feed arrives in load order,
    an on-time line is never behind that watermark, and the result does not
    depend on micro-batch boundaries. Later lines go to
    ``late_sales_lines`` for restatement and count nowhere here.

    Windows close as the watermark passes them, and a watermark takes effect
    in the micro-batch after the one that raised it. To close the last
    windows of a bounded feed, it ends with two heartbeat files, each a line
    with a NULL store code dated past the final window by more than the
    lateness limit.
    """
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    limit = F.expr(f"INTERVAL {lateness_hours} HOURS")
    schema = FEED_SCHEMAS["pos_lines"]
    prods, shops = product_codes(products), store_codes(stores)

    # Every on-time row, heartbeat included, must reach the watermark, so no
    # filter follows it (Catalyst would push it into the scan): acceptance is
    # a column from left joins, and unaccepted groups are dropped at the sink.
    on_time = (file_stream(spark, feed_dir, schema, files_per_batch, STATE_BATCH_BYTES)
               .filter(F.col("loaded_at") <= F.col("sold_at") + limit)
               .withWatermark("sold_at", f"{lateness_hours} hours")
               .dropDuplicatesWithinWatermark(["line_id"]))
    flagged = (on_time.withColumn("product_code", clean_code("product_code"))
               .withColumn("store_code", clean_code("store_code"))
               .join(prods.withColumn("_p", F.lit(True)), "product_code", "left")
               .join(shops.withColumn("_s", F.lit(True)), "store_code", "left"))
    ok = F.col("_p").isNotNull() & F.col("_s").isNotNull() & F.col("quantity").isNotNull()
    windows = (flagged.groupBy("store_code", F.window("sold_at", "1 hour").alias("w"))
               .agg(F.count_if(ok).alias("lines"),
                    F.sum(F.when(ok, F.col("amount").cast("decimal(10,2)"))).cast("decimal(18,2)").alias("revenue"))
               .select("store_code", F.col("w.start").alias("window_start"), "lines", "revenue"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        wh.append("hourly_store_sales", batch.filter(F.col("lines") > 0), label=f"batch {batch_id}")

    run_available(windows.writeStream.outputMode("append")
                  .foreachBatch(once_per_batch(wh, "hourly_store_sales", emit)), wh, "hourly_store_sales")

    late = (file_stream(spark, feed_dir, schema, files_per_batch)
            .filter(F.col("loaded_at") > F.col("sold_at") + limit))

    def set_aside(batch: DataFrame, _id: int) -> None:
        rows = (_cleaned(batch).join(prods, "product_code", "left_semi").join(shops, "store_code", "left_semi"))
        append_new_keys(wh, "late_sales_lines", rows, "line_id")

    run_available(late.writeStream.foreachBatch(once_per_batch(wh, "late_sales_lines", set_aside)),
                  wh, "late_sales_lines")
    if not wh.exists("hourly_store_sales"):
        return spark.createDataFrame([], "store_code string, window_start timestamp, lines long, revenue decimal(18,2)")
    return wh.read("hourly_store_sales").select(*WINDOW_COLUMNS)
