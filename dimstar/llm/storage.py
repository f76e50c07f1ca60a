"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.session import checkpoint_root


def stored(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write the rows as Parquet below the checkpoint folder and return them read from there.

    Later steps then don't repeat the work, and lost executors take nothing with them.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark, spark.conf.get('spark.sql.warehouse.dir'))}/table-{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(documents: DataFrame) -> DataFrame:
    """Add ``_row``, a number of its own for every row, in order of doc_id; rows without one come last.

    It is the doc_id itself where each row has one and none repeats. Otherwise the numbered rows are
    stored, so that they keep their numbers whenever they are read.
    """
    own = F.col("doc_id").cast("long")
    if documents.groupBy(own.alias("id")).count().where("id is null or count > 1").isEmpty():
        return documents.withColumn("_row", own)
    order = own.asc_nulls_last(), F.col("_row").asc()
    placed = documents.withColumn("_row", F.monotonically_increasing_id())
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
