"""Surrogate keys: generation and natural-to-surrogate lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstar.functions.codes import clean_code

MIN_ROWS_PER_RANGE = 50_000


def _order_cols(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def range_bounds(df: DataFrame, cols: list[Column], buckets: int | None = None, seed: int = 17) -> list:
    """Up to ``buckets - 1`` ascending sample values of the key, as range bounds.

    Bounds only balance the ranges; any bounds give correct results. One
    count and one sample of ``cols``: compute them once and pass them to every
    operator that ranges the same key.
    """
    total = df.count()
    if not buckets:
        # By default, one range per shuffle partition but no more than the data
        # warrants: small inputs need no splitting. An explicit count is kept.
        buckets = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                      -(-total // MIN_ROWS_PER_RANGE))
    if total == 0 or buckets <= 1:
        return []
    fraction = min(1.0, 64.0 * buckets / total)
    sample = (df.select(F.struct(*cols).alias("k")).sample(False, fraction, seed)
              .orderBy(F.asc_nulls_first("k")).collect())
    step = max(1, len(sample) // buckets)
    bounds = [sample[i]["k"] for i in range(step, len(sample), step)]
    return bounds[: buckets - 1]


def range_bucket(df: DataFrame, cols: list[Column], buckets: int | None = None,
                 bounds: list | None = None) -> Column:
    """Index of the sampled value range holding each row's ``cols`` (ascending,
    NULLs first). Ranges hold similar row counts however skewed any single
    column is, and a row's range depends only on its own values. ``bounds``
    (from ``range_bounds`` over the same kind of key) skips the sampling."""
    fields = df.select(*cols).schema.fields
    key_value = F.struct(*cols)
    bounds = bounds if bounds is not None else range_bounds(df, cols, buckets)

    def search(low: int, high: int) -> Column:
        """Halve the ranges from ``low`` to ``high`` with each comparison."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        bound = F.struct(*[F.lit(bounds[middle][i]).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])
        return F.when(key_value >= bound, search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def assign_keys(df: DataFrame, key: str, order_by: list[str | Column], start: int = 0,
                partitions: int | None = None, bounds: list | None = None) -> DataFrame:
    """Add ``key`` = ``start`` + 1-based position of each row in ascending ``order_by``
    (NULLs first).

    ``order_by`` must identify rows uniquely. A global ``row_number`` would
    pull every row into one task, so rows are split into value ranges whose
    bounds come from a small sample; each row's range follows from its own
    values, rows are numbered within their range, and each range is shifted
    by the row counts of the ranges before it. The result equals
    ``row_number() OVER (ORDER BY order_by)`` however the data is
    partitioned, so keys are 1..n without gaps and stable across reruns.
    Pass the largest existing key as ``start`` to extend a dimension without
    renumbering it.
    """
    cols = _order_cols(order_by)
    ranged = df.withColumn("_bucket", range_bucket(df, cols, partitions, bounds))
    offsets = (ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_bucket", "_offset"))
    within = Window.partitionBy("_bucket").orderBy(*[c.asc_nulls_first() for c in cols])
    # One row per range: always small enough to broadcast.
    return (ranged.join(F.broadcast(offsets), "_bucket")
            .withColumn(key, (F.lit(start) + F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_bucket", "_offset"))


def resolve_keys(fact: DataFrame, dim: DataFrame, natural_key: str, key: str,
                 dim_natural_key: str | None = None, on_missing: str = "error",
                 clean: bool = True) -> DataFrame:
    """Swap a fact's natural key for the dimension's surrogate ``key``.

    ``on_missing``: ``"error"`` fails the job on an unknown key, ``"null"``
    keeps the row with a NULL key, ``"drop"`` leaves the row out. Codes are
    compared trimmed and upper-cased when ``clean`` is set. The dimension is
    joined on its natural key; Spark broadcasts it when its size allows and
    shuffles otherwise.
    """
    dim_nk = dim_natural_key or natural_key
    lookup = dim.select(F.col(dim_nk).alias("_nk"), F.col(key))
    probe = clean_code(natural_key) if clean else F.col(natural_key)
    how = "inner" if on_missing == "drop" else "left"
    joined = fact.withColumn("_nk", probe).join(lookup, "_nk", how)
    if on_missing == "error":
        joined = joined.withColumn(key, F.when(
            F.col(key).isNull(),
            F.raise_error(F.concat(F.lit(f"unknown {natural_key}: "), F.coalesce(F.col("_nk"), F.lit("NULL")))),
        ).otherwise(F.col(key)))
    return joined.drop("_nk")
