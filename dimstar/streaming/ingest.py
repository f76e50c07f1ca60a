"""Ingest a file feed into a raw table, each file once and each key once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstar.sources import FEED_SCHEMAS, Warehouse
from dimstar.streaming.common import file_stream, once_per_batch, run_available


def append_new_keys(wh: Warehouse, table: str, batch: DataFrame, key: str) -> int:
    """Append rows of ``batch`` whose ``key`` the table does not hold yet.

    Repeats within the batch collapse. Keys already loaded are found in the
    table, so no state grows with the stream and rows are never dropped for
    lateness.
    """
    return wh.append_new(table, batch.dropDuplicates([key]), [key])


def ingest_feed(spark: SparkSession, feed_dir: str, feed: str, key: str, table: str,
                warehouse: Warehouse | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``feed_dir`` (schema of ``feed``) into ``table``."""
    wh = warehouse or Warehouse(spark)
    stream = file_stream(spark, feed_dir, FEED_SCHEMAS[feed], files_per_batch)
    apply = once_per_batch(wh, f"ingest_{table}", lambda df, _id: append_new_keys(wh, table, df, key))
    run_available(stream.writeStream.foreachBatch(apply), wh, f"ingest_{table}")
    return wh.read(table, FEED_SCHEMAS[feed]) if wh.exists(table) else spark.createDataFrame([], FEED_SCHEMAS[feed])


def pos_stream_ingest(spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Till feed files into ``raw_sales_lines``, one row per line id, columns as sent."""
    return ingest_feed(spark, feed_dir, "pos_lines", "line_id", "raw_sales_lines", warehouse, files_per_batch)


def stock_moves_stream_ingest(spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Stock movement feed files into ``raw_stock_moves``, one row per move id."""
    return ingest_feed(spark, feed_dir, "stock_moves", "move_id", "raw_stock_moves", warehouse, files_per_batch)
