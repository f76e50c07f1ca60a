"""Incremental refresh of the warehouse: sales, inventory, orders and customer history.

Each table takes up the rows that arrived since its last refresh and then holds what a full load of
everything that has arrived would give. Only what the new rows touch is computed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.operators.changes import effective_changes
from dimstar.operators.scd import scd2_versions
from dimstar.plans import customers, facts, inventory, orders
from dimstar.plans.cleansing import accepted_lines
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SALES, INVENTORY, ORDERS, CUSTOMERS = "fact_sales", "fact_inventory_snapshot", orders.SNAPSHOT_TABLE, "dim_customer_history"
DONE = "_refreshed"
CUSTOMER_BUCKETS = 16

Moment = dt.datetime | None


def _arrived(feed: DataFrame, column: str, since: Moment, until: Moment) -> DataFrame:
    """Rows that arrived from ``since`` on and before ``until``; None leaves that side open."""
    if since is not None:
        feed = feed.where(F.col(column) >= F.lit(since))
    return feed if until is None else feed.where(F.col(column) < F.lit(until))


def refresh_sales(wh: Warehouse, f: Feeds, since: Moment, until: Moment) -> None:
    """Append accepted lines that the fact doesn't hold yet."""
    lines = accepted_lines(_arrived(f.pos_lines, "loaded_at", since, until), f.products, f.stores)
    wh.append_new(SALES, facts.transaction_fact(lines, *facts.dimension_keys(f)), ["line_id"])


def refresh_inventory(wh: Warehouse, f: Feeds, since: Moment, until: Moment) -> None:
    """Replay the stores and products with new moves, and rewrite the weeks in which their rows changed."""
    accepted = lambda start: inventory.accepted_moves(_arrived(f.stock_moves, "loaded_at", start, until), f.products, f.stores)
    if not wh.exists(INVENTORY):
        wh.overwrite_partitions(INVENTORY, inventory.snapshot(accepted(None)), ["week_key"])
        return
    wh.checkpoint_dir()
    pair = inventory.PAIR
    touched = accepted(since).select(*pair).distinct().checkpoint()
    rebuilt = inventory.snapshot(accepted(None).join(touched, pair, "left_semi")).checkpoint()
    held = wh.read(INVENTORY).select(*inventory.SNAPSHOT_COLUMNS)
    before = held.join(touched, pair, "left_semi").select(*rebuilt.columns)
    weeks = rebuilt.exceptAll(before).unionAll(before.exceptAll(rebuilt)).select("week_key").distinct().checkpoint()
    rows = held.join(touched, pair, "left_anti").unionByName(rebuilt).join(F.broadcast(weeks), "week_key", "left_semi")
    wh.overwrite_partitions(INVENTORY, rows, ["week_key"], emptied=weeks)


def refresh_orders(wh: Warehouse, f: Feeds, since: Moment, until: Moment) -> None:
    """Merge new milestones into the accumulating snapshot."""
    orders.merge_event_batch(wh, orders.clean_events(_arrived(f.order_events, "recorded_at", since, until)))
    orders.publish_snapshot(wh, f.order_headers)


def refresh_customers(wh: Warehouse, f: Feeds, since: Moment, until: Moment) -> None:
    """Rebuild the versions of customers with new changes from all their changes.

    The history is stored in buckets of customers, of which only those touched are rewritten.
    """
    wh.checkpoint_dir()
    key, bucket = customers.KEY, F.pmod(F.xxhash64(customers.KEY), F.lit(CUSTOMER_BUCKETS)).cast("int")
    touched = _arrived(f.customer_changes, "captured_at", since, until).select(key).distinct().withColumn("bucket", bucket).checkpoint()
    changes = _arrived(f.customer_changes, "captured_at", None, until).join(touched.select(key), key, "left_semi")
    rows = scd2_versions(effective_changes(changes, key, "change_id", "changed_at"), key, customers.ORDER, customers.OP, customers.TRACKED)
    rows = rows.withColumn("bucket", bucket)
    if wh.exists(CUSTOMERS):
        buckets = F.broadcast(touched.select("bucket").distinct())
        others = wh.read(CUSTOMERS).join(buckets, "bucket", "left_semi").join(touched.select(key), key, "left_anti")
        rows = others.unionByName(rows)
    wh.overwrite_partitions(CUSTOMERS, rows, ["bucket"], emptied=touched)


TABLES: dict[str, tuple[str, list[str], Callable[[Warehouse, Feeds, Moment, Moment], None]]] = {
    "sales": (SALES, ["line_id"], refresh_sales),
    "inventory": (INVENTORY, ["week_key", *inventory.PAIR], refresh_inventory),
    "orders": (ORDERS, ["order_id"], refresh_orders),
    "customers": (CUSTOMERS, [customers.KEY, "valid_from"], refresh_customers),
}


def refresh(wh: Warehouse, f: Feeds, since: Moment, until: Moment) -> dict[str, int]:
    """Bring every table up to all rows that arrived before ``until``; those before ``since`` are in them.

    Returns the version of each table that the refresh left. A refresh that stopped goes on with the
    table it stopped in, and one that was completed is not done again.
    """
    period = f"{since} to {until}"
    done = {r.name: r.version for r in wh.read(DONE).where(F.col("period") == period).collect()} if wh.exists(DONE) else {}
    for name, (table, _, load) in TABLES.items():
        if name not in done:
            load(wh, f, since, until)
            done[name] = wh.version(table)
            wh.append(DONE, wh.spark.createDataFrame([(period, name, done[name])], "period string, name string, version long"))
    return done


def compare_versions(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row that counts the rows of two versions of a table, and those inserted, updated and removed.

    Rows are matched by ``key``; an update differs in any other column, NULL being equal to NULL.
    """
    others = sorted(set(before.columns) - set(key))
    state = lambda rows, name: rows.select(*key, F.struct(F.lit(1).alias("_"), *others).alias(name))
    both = state(before, "b").join(state(after, "a"), key, "full_outer")
    had, has = F.col("b").isNotNull(), F.col("a").isNotNull()
    counts = {"rows_before": had, "rows_after": has, "inserted": ~had, "updated": had & has & ~F.col("b").eqNullSafe(F.col("a")), "removed": ~has}
    return both.agg(*[F.count_if(condition).alias(name) for name, condition in counts.items()])


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                      cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Load what arrived before ``cutoff``, then the rest, and report what the second load changed in each table."""
    ensure_utc(spark)
    wh, f = warehouse or Warehouse(spark), Feeds(spark, source_dir)
    first, second = refresh(wh, f, None, cutoff), refresh(wh, f, cutoff, None)
    reports = []
    for name, (table, key, _) in TABLES.items():
        # Rows that the second load left where they were need no comparison.
        before, after, left = wh.split_versions(table, first[name], second[name])
        report = compare_versions(before, after, key).crossJoin(left.agg(F.count("*").alias("left")))
        totals = {c: F.col(c) + F.col("left") for c in ("rows_before", "rows_after")}
        reports.append(report.withColumns(totals).drop("left").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, reports)
