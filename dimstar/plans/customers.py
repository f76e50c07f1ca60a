"""Customer dimension jobs over the customer change feed.

The effective changes (exact repeats removed, one change per customer and
instant, the highest ``change_id`` winning a tie) drive every variant:
current master (CDC apply), types 0 to 7, the banded profile mini-dimension
and the change feed between two cut-offs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import clean_code, money, sum_cents, utc_date
from dimstar.operators.changes import apply_changes, diff_states, effective_changes
from dimstar.operators.groups import linked_groups, with_group_values
from dimstar.operators.keys import assign_keys
from dimstar.operators.measures import rates_in_force
from dimstar.operators.merge import upsert
from dimstar.operators.ordering import shift_within
from dimstar.operators.scd import (
    as_of_join, band, scd0, scd1, scd2_versions, scd3, with_current_values,
)
from dimstar.plans.cleansing import accepted_lines
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse

KEY, ORDER, OP = "customer_id", ["changed_at", "change_id"], "op"
ATTRIBUTES = ["full_name", "email", "city", "state", "segment", "loyalty_tier", "birth_year", "annual_income"]
TRACKED = ["city", "state", "segment", "loyalty_tier"]
# Bands of the profile mini-dimension: (upper bound, label), then the top label.
AGE_BANDS = [(25, "under 25"), (40, "25-39"), (60, "40-59")]
AGE_TOP = "60+"
INCOME_BANDS = [(30000, "under 30k"), (60000, "30k-60k"), (100000, "60k-100k")]
INCOME_TOP = "100k+"


def customer_changes(spark: SparkSession, source_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Effective customer changes, optionally only those before an instant."""
    ensure_utc(spark)
    raw = Feeds(spark, source_dir).customer_changes
    if before is not None:
        raw = raw.filter(F.col("changed_at") < F.lit(before))
    return effective_changes(raw, KEY, "change_id", "changed_at")


def _upserts(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col(OP) != "D")


def current_customers(changes: DataFrame) -> DataFrame:
    return apply_changes(changes, KEY, ORDER, OP, ATTRIBUTES)


def customer_cdc_apply(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply the change feed in change order; write and return ``customer``."""
    wh = warehouse or Warehouse(spark)
    wh.replace("customer", current_customers(customer_changes(spark, source_dir)))
    return wh.read("customer")


def customer_scd_type0(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original attribute values of every customer ever inserted or updated."""
    ch = _upserts(customer_changes(spark, source_dir))
    return scd0(ch, KEY, ORDER, ["full_name", "city", "state", "segment", "birth_year"], "first_seen_at")


def type1_rows(changes: DataFrame) -> DataFrame:
    return scd1(_upserts(changes), changes, KEY, ORDER, ATTRIBUTES, OP)


def customer_scd_type1(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Latest values per customer with deletes flagged; upserted into ``dim_customer``."""
    wh = warehouse or Warehouse(spark)
    batch = type1_rows(customer_changes(spark, source_dir))
    if wh.exists("dim_customer"):
        # Rows of the batch replace older rows of the same customer; others stay.
        current = wh.read("dim_customer")
        state = upsert(current, batch, [KEY], newer=("updated_at", "updated_at"))
        wh.replace("dim_customer", state, operation="MERGE")
    else:
        wh.replace("dim_customer", batch)
    return wh.read("dim_customer")


def type2_versions(changes: DataFrame) -> DataFrame:
    return scd2_versions(changes, KEY, ORDER, OP, TRACKED, surrogate="customer_key")


def customer_scd_type2(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Versions of the tracked attributes with validity intervals; writes ``dim_customer_history``."""
    wh = warehouse or Warehouse(spark)
    wh.replace("dim_customer_history", type2_versions(customer_changes(spark, source_dir)))
    return wh.read("dim_customer_history")


def customer_scd_type3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current segment and the segment before its last change."""
    ch = _upserts(customer_changes(spark, source_dir))
    return scd3(ch, KEY, ORDER, "segment", "current_segment", "previous_segment", "segment_changed_at")


def profile_bands(df: DataFrame, as_of_year: int = 2026) -> DataFrame:
    return (df.withColumn("age_band", band(F.lit(as_of_year) - F.col("birth_year"), AGE_BANDS, AGE_TOP))
            .withColumn("income_band", band(F.col("annual_income"), INCOME_BANDS, INCOME_TOP)))


def mini_dimension(spark: SparkSession, source_dir: str, as_of_year: int = 2026) -> DataFrame:
    ensure_utc(spark)
    raw = Feeds(spark, source_dir).customer_changes.filter(F.col(OP).isin("I", "U"))
    combos = profile_bands(raw, as_of_year).select("age_band", "income_band", "loyalty_tier").distinct()
    keyed = assign_keys(combos, "profile_key", ["age_band", "income_band", "loyalty_tier"])
    return keyed.select("profile_key", "age_band", "income_band", "loyalty_tier")


def customer_mini_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Banded age, income and loyalty-tier profiles observed in the feed."""
    return mini_dimension(spark, source_dir)


def customer_scd_type5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live type-1 customers with the key of their current profile."""
    ch = customer_changes(spark, source_dir)
    live = profile_bands(type1_rows(ch).filter(~F.col("is_deleted")))
    profiles = mini_dimension(spark, source_dir)
    cond = ((live["age_band"] == profiles["age_band"]) & (live["income_band"] == profiles["income_band"])
            & live["loyalty_tier"].eqNullSafe(profiles["loyalty_tier"]))
    return live.join(profiles, cond, "left").select(
        live[KEY], live["city"], live["segment"], profiles["profile_key"].alias("current_profile_key"))


def customer_scd_type6(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 versions that also carry the customer's latest city and segment."""
    versions = type2_versions(customer_changes(spark, source_dir))
    out = with_current_values(versions, KEY, ["city", "segment"])
    return out.select("customer_key", KEY, "city", "segment", "valid_from", "valid_to", "is_current",
                      "current_city", "current_segment")


def _customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return accepted_lines(f.pos_lines, f.products, f.stores)


def sales_by_tier_as_of_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by the loyalty tier each customer held when each sale happened."""
    ensure_utc(spark)
    versions = type2_versions(customer_changes(spark, source_dir))
    lines = _customer_lines(spark, source_dir).select(KEY, "sold_at", "amount")
    tiered = as_of_join(lines, versions, KEY, "sold_at", ["loyalty_tier"])
    return tiered.groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("lines"), sum_cents("amount").alias("revenue"))


def customer_scd_type7_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by segment as it was at sale time and as it is now."""
    ensure_utc(spark)
    versions = type2_versions(customer_changes(spark, source_dir))
    lines = _customer_lines(spark, source_dir).filter(F.col(KEY).isNotNull()).select(KEY, "sold_at", "amount")
    as_was = (as_of_join(lines, versions, KEY, "sold_at", ["segment"])
              .groupBy("segment").agg(sum_cents("amount").alias("as_was_revenue")))
    latest = versions.groupBy(KEY).agg(F.max_by("segment", "valid_from").alias("segment"))
    as_is = (lines.join(latest, KEY, "left")
             .groupBy("segment").agg(sum_cents("amount").alias("as_is_revenue")))
    both = as_was.join(as_is, as_was["segment"].eqNullSafe(as_is["segment"]), "full_outer")
    zero = F.lit(0).cast("decimal(18,2)")
    return both.select(F.coalesce(as_was["segment"], as_is["segment"]).alias("segment"),
                       F.coalesce("as_was_revenue", zero).alias("as_was_revenue"),
                       F.coalesce("as_is_revenue", zero).alias("as_is_revenue"))


def customer_change_feed(spark: SparkSession, source_dir: str,
                         before: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                         after: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Insert, update and delete rows between the master at two cut-offs."""
    old = current_customers(customer_changes(spark, source_dir, before))
    new = current_customers(customer_changes(spark, source_dir, after))
    return diff_states(old, new, KEY, ATTRIBUTES)


def conformed_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers from the change feed, web orders and till sales, by source precedence."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    master = type1_rows(customer_changes(spark, source_dir)).select(
        KEY, F.lit(1).alias("source_rank"), "state", "segment")
    headers = f.order_headers.filter(F.col(KEY).isNotNull())
    web = headers.groupBy(KEY).agg(
        F.max_by(clean_code("ship_state"), F.struct(F.col("ordered_at"), F.col("order_id"))).alias("state")
    ).select(KEY, F.lit(2).alias("source_rank"), "state", F.lit(None).cast("string").alias("segment"))
    till = (f.pos_lines.filter(F.col(KEY).isNotNull()).select(KEY).distinct()
            .select(KEY, F.lit(3).alias("source_rank"), F.lit(None).cast("string").alias("state"),
                    F.lit(None).cast("string").alias("segment")))
    members = master.unionByName(web).unionByName(till)
    best = F.min_by(F.struct("source_rank", "state", "segment"), F.col("source_rank"))
    return (members.groupBy(KEY).agg(best.alias("_b"))
            .select(KEY, F.col("_b.source_rank").cast("int").alias("source_rank"),
                    F.col("_b.state").alias("state"), F.col("_b.segment").alias("segment")))


def customer_match_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that ever had an email address in common, directly or through others, under one master.

    The master is the smallest id of the group. Addresses are compared trimmed and in lower case; NULL and
    blank ones match nothing. Deleted customers take part.
    """
    changes = Feeds(spark, source_dir).customer_changes
    email = F.lower(F.trim("email"))
    members = changes.select(KEY, F.when(email != "", email).alias("email"))
    groups = linked_groups(members, KEY, "email", "master_id")
    sized = with_group_values(groups, "master_id", KEY, {"group_size": (F.count("*"), F.sum("group_size"))})
    return sized.select(KEY, "master_id", "group_size")


def customer_master_merge(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge duplicate customers (see ``customer_match_groups``) into one master record with all their purchases.

    Each detail is the latest one that any of the group's records ever had, so records fill each other's gaps
    and a deletion wipes nothing. Writes the masters to ``dim_customer_master`` and the master of every
    customer to ``customer_master_map``.
    """
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    wh.replace("customer_master_map", customer_match_groups(spark, source_dir))
    members = wh.read("customer_master_map")
    changes = f.customer_changes.join(members, KEY)
    latest = lambda c: F.max_by(c, F.when(F.trim(c) != "", F.struct("changed_at", "change_id"))).alias(c)
    details = ["full_name", "email", "city", "state", "segment", "loyalty_tier"]
    masters = changes.groupBy("master_id").agg(F.max("group_size").alias("group_size"), *[latest(c) for c in details])

    def purchases(rows: DataFrame, number: str, out: str) -> DataFrame:
        """Distinct purchases per master; a receipt may name several customers of a group."""
        mine = rows.where(F.col(KEY).isNotNull()).select(KEY, number).distinct().join(members, KEY)
        return mine.select("master_id", number).distinct().groupBy("master_id").agg(F.count("*").alias(out))

    merged = (masters.join(purchases(accepted_lines(f.pos_lines, f.products, f.stores), "txn_id", "receipts"), "master_id", "left")
              .join(purchases(f.order_headers, "order_id", "web_orders"), "master_id", "left")
              .fillna(0, ["receipts", "web_orders"]))
    wh.replace("dim_customer_master", merged)
    return wh.read("dim_customer_master")


def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who moved from one segment to another, per quarter of the move.

    Segments are compared trimmed and in lower case; having none is a segment too. A customer's first
    version is no move.
    """
    versions = type2_versions(customer_changes(spark, source_dir)).select(
        KEY, "valid_from", F.lower(F.trim(F.col("segment"), F.lit(" \t\r\n"))).alias("segment"))
    moves = shift_within(versions, KEY, ["valid_from"], [KEY, "segment"]).where(
        F.col(f"_prev_{KEY}").isNotNull() & ~F.col("segment").eqNullSafe(F.col("_prev_segment")))
    day = utc_date("valid_from")
    return moves.groupBy(F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.col("_prev_segment").alias("from_segment"),
                         F.col("segment").alias("to_segment")).agg(F.count_distinct(KEY).alias("customers"))


def customer_value_dimension(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, home: str = "ALD") -> DataFrame:
    """Every customer's segment with lifetime till and web purchases in the home currency.

    Purchases are summed per customer, currency and day, then converted at the rate in force that day, with
    rates to 8 decimal places; only totals are rounded. A total is NULL where a rate is missing. Returns
    subtract and cancelled orders count. Writes ``dim_customer_value``.
    """
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    lines = accepted_lines(f.pos_lines, f.products, f.stores).where(F.col(KEY).isNotNull())
    headers = f.order_headers.where(F.col(KEY).isNotNull()).dropDuplicates(["order_id"])
    currencies = f.stores.select(clean_code("store_code").alias("store_code"), "currency")
    till = lines.drop("currency").join(currencies, "store_code").select(
        KEY, "currency", utc_date("sold_at").alias("day"), F.lit("till").alias("channel"), money("amount").alias("amount"))
    web = f.order_lines.dropDuplicates(["order_id", "line_no"]).join(headers.select("order_id", KEY, "currency", "ordered_at"), "order_id").select(
        KEY, "currency", utc_date("ordered_at").alias("day"), F.lit("web").alias("channel"), (F.col("quantity") * money("unit_price")).alias("amount"))
    daily = till.unionByName(web).groupBy(KEY, "channel", "currency", "day").agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    rates = rates_in_force(f.fx_rates, "currency", "rate_date", "rate_to_ald", daily.select("day"), date_out="day")
    rate = F.when(F.col("currency") == home, F.lit(1)).otherwise(F.col("rate")).cast("decimal(18,8)")
    priced = daily.join(rates, ["currency", "day"], "left").withColumn("value", (F.col("amount") * rate).cast("decimal(28,10)"))

    def total(channel: str) -> Column:
        mine = F.col("channel") == channel
        unknown = F.count_if(mine & F.col("value").isNull()) > 0
        value = F.coalesce(F.sum(F.when(mine, F.col("value"))), F.lit(0)).cast("decimal(18,2)")
        return F.when(~unknown, value).alias(f"{channel}_value")

    values = priced.groupBy(KEY).agg(total("till"), total("web"), F.lit(True).alias("_valued"))
    receipts = lines.groupBy(KEY).agg(F.count_distinct("txn_id").alias("receipts"), F.min("sold_at").alias("_first_sale"), F.max("sold_at").alias("_last_sale"))
    orders = headers.groupBy(KEY).agg(F.count("*").alias("web_orders"), F.min("ordered_at").alias("_first_order"), F.max("ordered_at").alias("_last_order"))
    customers = conformed_customer_dimension(spark, source_dir).select(KEY, "segment")
    joined = customers.join(values, KEY, "left").join(receipts, KEY, "left").join(orders, KEY, "left")
    # Without purchases a total is 0; NULL is left to mean a missing rate.
    value = lambda c: F.when(F.col("_valued"), F.col(c)).otherwise(F.lit(0).cast("decimal(18,2)")).alias(c)
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    wh.replace("dim_customer_value", joined.select(
        KEY, "segment", number("receipts"), value("till_value"), number("web_orders"), value("web_value"),
        F.least("_first_sale", "_first_order").alias("first_purchase_at"), F.greatest("_last_sale", "_last_order").alias("last_purchase_at")))
    return wh.read("dim_customer_value")
