"""Order jobs: the order accumulating snapshot (batch, replayed as of an
earlier moment, and maintained by merges), stage-lag summaries, the daily
backlog, and header/line facts with allocation and promotion bridges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.functions import clean_code, date_key, money, month_key, utc_date
from dimstar.operators.accumulating import combine_times, join_roles, lag_days, milestone_times, order_snapshot_columns, status_of
from dimstar.operators.dimensions import date_dimension
from dimstar.operators.measures import allocate
from dimstar.operators.merge import When, merge
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse

MILESTONES = ["ordered", "paid", "shipped", "delivered", "cancelled"]
TIME_COLS = [f"{m}_at" for m in MILESTONES]
SNAPSHOT_COLUMNS = [
    "order_id", "customer_id", "date_ordered_key", "date_paid_key", "date_shipped_key",
    "date_delivered_key", "days_to_payment", "days_to_ship", "days_to_deliver", "order_status",
]


def clean_events(order_events: DataFrame) -> DataFrame:
    """One row per event id, milestone trimmed and lower-cased."""
    return (order_events.dropDuplicates(["event_id"])
            .withColumn("milestone", F.lower(F.trim("milestone"))))


def header_customers(order_headers: DataFrame) -> DataFrame:
    return order_headers.select("order_id", "customer_id").dropDuplicates(["order_id"])


def snapshot_from_times(times: DataFrame, headers: DataFrame) -> DataFrame:
    """Snapshot rows of opened orders (those with an ordered event)."""
    opened = times.filter(F.col("ordered_at").isNotNull())
    return (order_snapshot_columns(opened, "order_id")
            .join(header_customers(headers), "order_id", "left")
            .select(*SNAPSHOT_COLUMNS))


def order_snapshot(spark: SparkSession, source_dir: str, recorded_before: dt.datetime | None = None) -> DataFrame:
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    events = f.order_events
    if recorded_before is not None:
        events = events.filter(F.col("recorded_at") < F.lit(recorded_before))
    return snapshot_from_times(milestone_times(clean_events(events), "order_id", "milestone", "event_at", MILESTONES),
                               f.order_headers)


def order_fulfilment_as_of(spark: SparkSession, source_dir: str,
                           cutoff: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The snapshot as the warehouse knew it at ``cutoff`` (events recorded before it)."""
    return order_snapshot(spark, source_dir, recorded_before=cutoff)


def _batch_label(granularity: str):
    if granularity == "month":
        return F.date_format("recorded_at", "yyyy-MM")
    if granularity == "quarter":
        return F.concat(F.year("recorded_at").cast("string"), F.lit("-Q"), F.quarter("recorded_at").cast("string"))
    return F.year("recorded_at").cast("string")


TIMES_SCHEMA = T.StructType([T.StructField("order_id", T.StringType())]
                            + [T.StructField(c, T.TimestampType()) for c in TIME_COLS])
# The merged state is partitioned by the month an order opened in, which
# never changes, so a batch rewrites only the months of the orders it touches.
STATE_SCHEMA = T.StructType(TIMES_SCHEMA.fields + [T.StructField("open_month", T.IntegerType())])


STATE_TABLE, PENDING_TABLE, SNAPSHOT_TABLE = "order_fulfilment_state", "order_events_pending", "fact_order_fulfilment"


def merge_event_batch(wh: Warehouse, batch_events: DataFrame) -> None:
    """Merge one batch of cleaned order events into the accumulating snapshot state.

    Opens rows for orders whose ordered event the batch (or the held
    events) brings, merges later milestones into open rows (the earliest
    time of each milestone wins, so replaying a batch changes nothing) and
    holds milestones of orders not yet opened in the pending table. An
    update never inserts a row. Only the ``open_month`` partitions of the
    touched orders are read and rewritten; finding them reads just the
    ``order_id`` and ``open_month`` columns of the state.
    """
    spark = wh.spark
    names = TIMES_SCHEMA.names
    has_state = wh.exists(STATE_TABLE)
    pending = wh.current(PENDING_TABLE, TIMES_SCHEMA)
    incoming = milestone_times(batch_events, "order_id", "milestone", "event_at", MILESTONES)
    incoming = combine_times(incoming, pending, "order_id", MILESTONES)
    if has_state:
        index = wh.read(STATE_TABLE, STATE_SCHEMA).select("order_id", "open_month")
        updates = incoming.join(index, "order_id", "inner")
        fresh = incoming.join(index, "order_id", "left_anti")
    else:
        updates = spark.createDataFrame([], STATE_SCHEMA)
        fresh = incoming
    opens = (fresh.filter(F.col("ordered_at").isNotNull())
             .withColumn("open_month", (F.year(utc_date("ordered_at")) * 100 + F.month(utc_date("ordered_at"))).cast("int")))
    held = fresh.filter(F.col("ordered_at").isNull()).select(*names)
    wh.checkpoint_dir()
    changed = updates.select(*STATE_SCHEMA.names).unionByName(opens.select(*STATE_SCHEMA.names)).checkpoint(eager=True)
    months = [r["open_month"] for r in changed.select("open_month").distinct().collect()]
    if has_state and months:
        old = wh.read(STATE_TABLE, STATE_SCHEMA).filter(F.col("open_month").isin(months))
        merged = (old.unionByName(changed).groupBy("order_id")
                  .agg(*[F.min(c).alias(c) for c in TIME_COLS], F.first("open_month").alias("open_month")))
    else:
        merged = changed
    merged = merged.select(*STATE_SCHEMA.names)
    # Held events are kept until the state that took them up is written: merging them again changes nothing.
    if months:
        if has_state:
            wh.overwrite_partitions(STATE_TABLE, merged, ["open_month"], operation="MERGE")
        else:
            wh.replace(STATE_TABLE, merged, partition_by=["open_month"])
    wh.replace(PENDING_TABLE, held)


def publish_snapshot(wh: Warehouse, order_headers: DataFrame) -> DataFrame:
    """Write ``fact_order_fulfilment`` from the merged state and return it."""
    state = wh.read(STATE_TABLE, STATE_SCHEMA).select(*TIMES_SCHEMA.names) if wh.exists(STATE_TABLE) \
        else wh.spark.createDataFrame([], TIMES_SCHEMA)
    wh.replace(SNAPSHOT_TABLE, snapshot_from_times(state, order_headers))
    return wh.read(SNAPSHOT_TABLE).select(*SNAPSHOT_COLUMNS)


def order_fulfilment_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                          granularity: str = "year", max_batches: int | None = None) -> DataFrame:
    """Maintain ``fact_order_fulfilment`` by merging recorded-at batches of events.

    Events are processed in batches by the period (``granularity``) of their
    ``recorded_at``; each batch goes through ``merge_event_batch``. Processed
    batches are recorded in ``_processed_batches`` with their event counts;
    rerunning with the same warehouse takes up the batches that are new or have
    gained events since. A batch merged again changes nothing it had already
    merged. ``max_batches`` stops early (to exercise resuming).
    """
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    f = Feeds(spark, source_dir)
    events = clean_events(f.order_events).withColumn("_batch", _batch_label(granularity))
    counts = events.groupBy("_batch").agg(F.count(F.lit(1)).alias("events")).orderBy("_batch").collect()
    done = {}
    if wh.exists("_processed_batches"):
        done = {r["batch"]: r["events"] for r in wh.read("_processed_batches").groupBy("batch").agg(F.max("events").alias("events")).collect()}
    todo = [r for r in counts if done.get(r["_batch"], 0) < r["events"]]
    if max_batches is not None:
        todo = todo[:max_batches]
    for label, n in todo:
        merge_event_batch(wh, events.filter(F.col("_batch") == label).drop("_batch"))
        wh.append("_processed_batches", spark.createDataFrame([(label, n)], "batch string, events long"))
    return publish_snapshot(wh, f.order_headers)


def order_snapshot_versions(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                            max_loads: int | None = None) -> DataFrame:
    """Load the order snapshot month by month and show from its versions how each order's row changed.

    Each month in which events were recorded becomes one version of ``fact_order_snapshot``, which stays
    readable (``Warehouse.read(table, version=...)``). A load writes only the partitions whose orders it
    touches; an order lies in that of the month that inserted it. Running again loads the months that are new or have gained events
    since. ``max_loads`` stops early (to exercise resuming).

    Returns one row per order and month that inserted or changed it, with the names of the changed columns.
    """
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    f = Feeds(spark, source_dir)
    table, landed = "fact_order_snapshot", "order_snapshot_changes"
    events = clean_events(f.order_events).withColumn("load_month", month_key(utc_date("recorded_at")))
    counts = events.groupBy("load_month").count().orderBy("load_month").collect()
    loads = {f"{month} with {n} events": month for month, n in counts}
    todo = [label for label in loads if label not in wh.labels(table)][:max_loads]
    if todo:
        # What an order's row becomes with each month's events, for all months in one pass over the feed.
        earlier = Window.partitionBy("order_id").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
        times = milestone_times(events, ["order_id", "load_month"], "milestone", "event_at", MILESTONES)
        times = times.withColumns({c: F.min(c).over(earlier) for c in TIME_COLS}).where("ordered_at is not null")
        times = times.withColumn("inserted_in", F.min("load_month").over(earlier))
        rows = order_snapshot_columns(times, "order_id", "load_month", "inserted_in").join(header_customers(f.order_headers), "order_id", "left")
        wh.replace(landed, rows.select(*SNAPSHOT_COLUMNS, "inserted_in", "load_month"), partition_by=["load_month"])
    for label in todo:
        changed = wh.read(landed).where(F.col("load_month") == loads[label]).drop("load_month")
        touched = [r.inserted_in for r in changed.select("inserted_in").distinct().collect()]
        merged = changed
        if wh.exists(table):
            kept = wh.read(table).where(F.col("inserted_in").isin(touched)).join(changed.select("order_id"), "order_id", "left_anti")
            merged = changed.unionByName(kept)
        wh.overwrite_partitions(table, merged, ["inserted_in"], operation="MERGE", label=label)

    values = sorted(SNAPSHOT_COLUMNS[1:])
    month = F.split("label", " ")[0].cast("int").alias("load_month")
    # Of a month loaded again, the last version counts.
    states = wh.written(table).groupBy("order_id", month).agg(F.max_by(F.struct(*values), "version").alias("now"))
    states = states.withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("load_month")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values]))
    inserted = F.col("before").isNull()
    return states.select(
        "order_id", "load_month", F.col("before.order_status").alias("status_before"), F.col("now.order_status").alias("status_after"),
        F.when(inserted, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"), inserted.alias("inserted"),
    ).where("inserted or size(changed_columns) > 0").drop("inserted")


def merge_milestones(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Snapshot rows after newly recorded events: matched orders are updated, none is inserted.

    A milestone sets its own date and lag and moves the status on, never back; of a milestone that both
    sides hold the earlier date counts. So merging the same events again changes nothing. ``updated``
    tells which rows differ from before.
    """
    times = milestone_times(events, "order_id", "milestone", "event_at", MILESTONES)
    batch = times.select("order_id", *[date_key(utc_date(f"{m}_at")).alias(m) for m in MILESTONES])
    dated = [m for m in MILESTONES if m != "cancelled"]
    key = {m: F.least(f"date_{m}_key", f"src_{m}") for m in dated}
    day = {m: F.to_date(key[m].cast("string"), "yyyyMMdd") for m in dated}
    reached = {m: key[m].isNotNull() for m in dated}
    reached["cancelled"] = F.col("src_cancelled").isNotNull() | (F.col("order_status") == "cancelled")
    lags = {"days_to_payment": "paid", "days_to_ship": "shipped", "days_to_deliver": "delivered"}
    values = {f"date_{m}_key": key[m] for m in dated} | {lag: lag_days(day["ordered"], day[m]) for lag, m in lags.items()}
    values["order_status"] = status_of(reached, ["delivered", "shipped", "paid", "cancelled"], "ordered")
    row = F.struct(*SNAPSHOT_COLUMNS)
    merged = merge(snapshot.select(*SNAPSHOT_COLUMNS, row.alias("before")), batch, ["order_id"], [When(values)], check_unique=False)
    return merged.select(*SNAPSHOT_COLUMNS, (~row.eqNullSafe(F.col("before"))).alias("updated"))


def order_milestone_merge(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                          cutoff: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Merge the milestones recorded from ``cutoff`` on into the snapshot as it was then; writes ``fact_order_fulfilment``."""
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    wh.replace(SNAPSHOT_TABLE, order_fulfilment_as_of(spark, source_dir, cutoff))
    recorded = clean_events(Feeds(spark, source_dir).order_events.where(F.col("recorded_at") >= F.lit(cutoff)))
    wh.replace(SNAPSHOT_TABLE, merge_milestones(wh.read(SNAPSHOT_TABLE), recorded), operation="MERGE")
    return wh.read(SNAPSHOT_TABLE)


def order_fulfilment_weekdays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by the weekdays on which they were placed, paid, shipped and delivered.

    One date dimension is joined in four roles; a milestone not reached has a NULL weekday.
    """
    snap = order_snapshot(spark, source_dir)
    roles = ["ordered", "paid", "shipped", "delivered"]
    keys = [f"date_{role}_key" for role in roles]
    first, last = snap.agg(F.min(F.least(*keys)), F.max(F.greatest(*keys))).first()
    iso = lambda key: f"{key // 10000:04}-{key // 100 % 100:02}-{key % 100:02}"
    dates = date_dimension(spark, *map(iso, (first or 19700101, last or 19700101))).select("date_key", F.col("day_of_week").alias("day"))
    joined = join_roles(snap, dates, "date_key", {key: f"{role}_" for key, role in zip(keys, roles)})
    return joined.groupBy(*[f"{role}_day" for role in roles]).agg(
        F.count("*").alias("orders"), F.avg("days_to_deliver").alias("avg_days_to_deliver"))


def order_lag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status with average stage durations (NULL lags skipped)."""
    snap = order_snapshot(spark, source_dir)
    return snap.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("days_to_payment").alias("avg_days_to_payment"),
        F.avg("days_to_ship").alias("avg_days_to_ship"),
        F.avg("days_to_deliver").alias("avg_days_to_deliver"))


def order_milestone_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders reaching each milestone per date, through one date dimension in four roles."""
    snap = order_snapshot(spark, source_dir)
    roles = {"ordered": "date_ordered_key", "paid": "date_paid_key",
             "shipped": "date_shipped_key", "delivered": "date_delivered_key"}
    stacked = snap.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(c).alias("date_key")) for r, c in roles.items()])).alias("_r")
    ).select("_r.*").filter(F.col("date_key").isNotNull())
    counts = stacked.groupBy("date_key").agg(*[F.count_if(F.col("role") == r).alias(r) for r in roles])
    span = snap.agg(*[F.min(c).alias(f"lo_{r}") for r, c in roles.items()],
                    *[F.max(c).alias(f"hi_{r}") for r, c in roles.items()]).first()
    lows = [v for k, v in span.asDict().items() if k.startswith("lo_") and v is not None]
    highs = [v for k, v in span.asDict().items() if k.startswith("hi_") and v is not None]
    if not lows:
        return counts.select("date_key", F.lit(None).cast("date").alias("full_date"),
                             F.lit(None).cast("string").alias("day_of_week"), *roles)
    lo, hi = str(min(lows)), str(max(highs))
    dates = date_dimension(spark, f"{lo[:4]}-{lo[4:6]}-{lo[6:]}", f"{hi[:4]}-{hi[4:6]}-{hi[6:]}")
    return counts.join(dates.select("date_key", "full_date", "day_of_week"), "date_key", "left").select(
        "date_key", "full_date", "day_of_week", *roles)


def order_backlog_daily(spark: SparkSession, source_dir: str, start: str = "2024-01-01",
                        end: str = "2026-06-30") -> DataFrame:
    """Orders in each status at the end of every day from ``start`` to ``end``.

    Each order contributes +1/-1 deltas on the days its status changes; a
    running sum of the per-day deltas over the calendar gives the counts.
    The work is per order plus one small calendar-sized window.
    """
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    times = milestone_times(clean_events(f.order_events), "order_id", "milestone", "event_at", MILESTONES)
    days = times.filter(F.col("ordered_at").isNotNull()).select(
        "order_id", *[utc_date(f"{m}_at").alias(m) for m in MILESTONES])
    o = F.col("ordered")
    change_days = F.array_sort(F.array_distinct(F.filter(
        F.array(*[F.greatest(F.col(m), o) for m in MILESTONES]), lambda x: x.isNotNull())))

    def status_at(day):
        reached = {m: F.col(m).isNotNull() & (F.col(m) <= day) for m in ["delivered", "shipped", "paid", "cancelled"]}
        out = F.when(reached["delivered"], "delivered").when(reached["shipped"], "shipped") \
            .when(reached["paid"], "paid").when(reached["cancelled"], "cancelled")
        return out.otherwise("ordered")

    steps = days.select("order_id", *MILESTONES, F.posexplode(change_days).alias("_i", "day"),
                        change_days.alias("_days"))
    steps = steps.withColumn("status", status_at(F.col("day"))).withColumn(
        "next_day", F.try_element_at("_days", F.col("_i") + 2))
    deltas = steps.select(F.explode(F.array(
        F.struct(F.col("day").alias("day"), F.col("status").alias("status"), F.lit(1).alias("d")),
        F.struct(F.col("next_day").alias("day"), F.col("status").alias("status"), F.lit(-1).alias("d")),
    )).alias("_e")).select("_e.*").filter(F.col("day").isNotNull())
    per_day = deltas.groupBy("day").agg(*[F.sum(F.when(F.col("status") == s, F.col("d")).otherwise(0)).alias(s)
                                          for s in MILESTONES])
    calendar = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 DAY)) AS day")
    # Deltas dated before the calendar set the opening counts (one row).
    before = per_day.filter(F.col("day") < F.lit(start).cast("date")).agg(
        *[F.coalesce(F.sum(s), F.lit(0)).alias(f"_b_{s}") for s in MILESTONES]).withColumn("_one", F.lit(1))
    grid = (calendar.join(per_day, "day", "left").withColumn("_one", F.lit(1))
            .join(F.broadcast(before), "_one", "left"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(F.col("day").alias("as_of_date"), *[
        (F.col(f"_b_{s}") + F.sum(F.coalesce(F.col(s), F.lit(0))).over(running)).cast("long").alias(s)
        for s in ["ordered", "paid", "shipped", "delivered", "cancelled"]])


def _lines(f: Feeds) -> DataFrame:
    return f.order_lines.dropDuplicates(["order_id", "line_no"])


def _headers(f: Feeds) -> DataFrame:
    return f.order_headers.dropDuplicates(["order_id"])


def order_line_extended_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extended amount = quantity x unit price in exact cents, checked against the stated amount."""
    f = Feeds(spark, source_dir)
    ext = (F.col("quantity") * money("unit_price")).cast("decimal(18,2)")
    stated = money("line_amount").cast("decimal(18,2)")
    return _lines(f).select(
        "order_id", "line_no", "quantity", money("unit_price").alias("unit_price"),
        ext.alias("extended_amount"), stated.alias("stated_amount"),
        F.when(stated.isNull(), F.lit(None).cast("boolean")).otherwise(ext == stated).alias("matches"))


def order_header_line_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines carrying their header's keys and attributes (lines without a header dropped)."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    h = _headers(f).select("order_id", "customer_id", "store_code", "channel", "ordered_at", "currency",
                           date_key(utc_date("ordered_at")).alias("order_date_key"))
    lines = _lines(f).select("order_id", "line_no", clean_code("product_code").alias("product_code"), "quantity",
                             (F.col("quantity") * money("unit_price")).cast("decimal(18,2)").alias("extended_amount"))
    return lines.join(h, "order_id", "inner").select(
        "order_id", "line_no", "customer_id", "store_code", "channel", "ordered_at", "order_date_key", "currency",
        "product_code", "quantity", "extended_amount")


def order_freight_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's freight spread over its lines by line value, to the cent."""
    f = Feeds(spark, source_dir)
    h = _headers(f).select("order_id", money("freight_amount").alias("_freight"))
    lines = _lines(f).select("order_id", "line_no",
                             (F.col("quantity") * money("unit_price")).cast("decimal(18,2)").alias("weight"))
    out = allocate(lines.join(h, "order_id", "inner"), ["order_id"], ["line_no"], "weight", "_freight",
                   "allocated_freight")
    return out.select("order_id", "line_no", "weight", "allocated_freight")


def order_promo_bridge_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by promotion code through a weighted order-to-code bridge."""
    f = Feeds(spark, source_dir)
    value = _lines(f).groupBy("order_id").agg(
        F.sum((F.col("quantity") * money("unit_price")).cast("decimal(18,2)")).alias("_value"))
    codes = F.array_distinct(F.filter(F.transform("promo_codes", lambda c: F.upper(F.trim(c))),
                                      lambda c: c.isNotNull()))
    bridge = (_headers(f).select("order_id", codes.alias("_codes")).filter(F.size("_codes") > 0)
              .select("order_id", F.explode("_codes").alias("promo_code"),
                      (F.lit(1.0) / F.size("_codes")).alias("weight")))
    j = bridge.join(value, "order_id", "left").withColumn(
        "_value", F.coalesce(F.col("_value"), F.lit(0).cast("decimal(18,2)")))
    return j.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_value").cast("decimal(18,2)").alias("impact_revenue"),
        F.sum(F.col("_value").cast("double") * F.col("weight")).alias("weighted_revenue"))
