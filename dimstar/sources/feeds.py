"""Raw feeds of the retail warehouse, always read with a declared schema.

Schemas are never inferred: a feed whose file drifts from its declaration
fails at read time instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_code", _S), ("product_name", _S), ("category", _S), ("subcategory", _S),
        ("department", _S), ("brand", _S), ("size_label", _S), ("list_price", _D),
        ("launched_on", _DT), ("is_active", _B)),
    "org_units": _schema(
        ("unit_id", _L), ("parent_id", _L), ("unit_name", _S), ("unit_level", _S)),
    "stores": _schema(
        ("store_code", _S), ("store_name", _S), ("store_type", _S), ("city", _S), ("state", _S),
        ("region", _S), ("country", _S), ("unit_id", _L), ("time_zone", _S), ("currency", _S),
        ("floor_area", _I), ("opened_on", _DT)),
    "promo_windows": _schema(
        ("promo_code", _S), ("promo_name", _S), ("product_code", _S), ("starts_on", _DT),
        ("ends_on", _DT), ("discount_pct", _D), ("channel", _S)),
    "fx_rates": _schema(("rate_date", _DT), ("currency", _S), ("rate_to_ald", _D)),
    "pos_lines": _schema(
        ("line_id", _L), ("txn_id", _S), ("line_no", _I), ("sold_at", _TS), ("store_code", _S),
        ("product_code", _S), ("customer_id", _L), ("promo_code", _S), ("quantity", _I),
        ("unit_price", _D), ("discount_amount", _D), ("amount", _D), ("currency", _S),
        ("tender_type", _S), ("entry_mode", _S), ("loyalty_scanned", _B), ("note", _S),
        ("source_file", _S), ("loaded_at", _TS)),
    "stock_moves": _schema(
        ("move_id", _L), ("store_code", _S), ("product_code", _S), ("move_type", _S),
        ("quantity", _I), ("unit_cost", _D), ("moved_at", _TS), ("po_number", _S),
        ("loaded_at", _TS)),
    "order_headers": _schema(
        ("order_id", _S), ("customer_id", _L), ("store_code", _S), ("channel", _S),
        ("ordered_at", _TS), ("currency", _S), ("freight_amount", _D), ("order_discount", _D),
        ("promo_codes", T.ArrayType(_S)), ("ship_state", _S)),
    "order_lines": _schema(
        ("order_id", _S), ("line_no", _I), ("product_code", _S), ("quantity", _I),
        ("unit_price", _D), ("line_amount", _D)),
    "order_events": _schema(
        ("event_id", _L), ("order_id", _S), ("milestone", _S), ("event_at", _TS),
        ("recorded_at", _TS), ("carrier", _S), ("source_system", _S)),
    "customer_changes": _schema(
        ("change_id", _L), ("customer_id", _L), ("op", _S), ("changed_at", _TS),
        ("full_name", _S), ("email", _S), ("city", _S), ("state", _S), ("segment", _S),
        ("loyalty_tier", _S), ("birth_year", _I), ("annual_income", _D), ("captured_at", _TS)),
    "class_attendance": _schema(
        ("scan_id", _L), ("student_id", _L), ("class_id", _L), ("teacher_id", _L),
        ("attended_on", _DT), ("scanned_at", _TS)),
    # Click events; ``ts`` is stored without a zone and read as a UTC instant.
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D),
        ("props", _S)),
}


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Feeds:
    """Lazy accessor for the feeds under one root folder: ``Feeds(spark, root).pos_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FEED_SCHEMAS:
            raise AttributeError(name)
        return read_feed(self.spark, self.root, name)
