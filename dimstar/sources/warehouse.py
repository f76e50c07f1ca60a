"""Parquet warehouse whose tables change by whole, committed writes.

Each ``Warehouse`` owns one run folder ``<root>/<run_id>``. A write puts its
rows into a folder of its own, ``<table>/_load=<n>``, and becomes part of the
table with its row in ``_load_audit`` (table, version, operation, rows), which
is written last. Until then, and after a stop at any point before, readers see
the table as it was; the rows of a write that never finished stay unread. The
audit rows are the table history, and every version stays readable.

One writer per run folder at a time is assumed. Reopening a warehouse with its
``run_id`` resumes it. Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.session import checkpoint_root, new_run_id

AUDIT_TABLE = "_load_audit"
HISTORY_COLUMNS = ["table_name", "version", "operation", "rows_written", "written_at", "run_id"]
AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), False),
    T.StructField("written_at", T.TimestampType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("load", T.LongType(), False),
    T.StructField("table_schema", T.StringType(), False),
    T.StructField("adds_to_table", T.BooleanType(), False),
    T.StructField("partitioned_by", T.ArrayType(T.StringType())),
    T.StructField("replaced_partitions", T.ArrayType(T.StringType())),
    T.StructField("label", T.StringType()),
])

CREATE, APPEND, MERGE, OVERWRITE_PARTITIONS = "CREATE OR REPLACE", "WRITE", "MERGE", "OVERWRITE PARTITIONS"
LOAD = "_load"


def _partition(columns: list[str]) -> Column:
    """The partition a row lies in, as one text."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


class Warehouse:
    """Tables of one warehouse run, stored as Parquet below ``root/run_id``."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        root = root or spark.conf.get("dimstar.warehouse.dir", None) \
            or spark.conf.get("spark.sql.warehouse.dir")
        self.run_id = run_id or new_run_id()
        self.base = f"{root.rstrip('/')}/{self.run_id}"
        # A new run folder holds no tables yet; a reopened one is read when first needed.
        self._writes: dict[str, list[Row]] | None = None if run_id else {}

    # ---- paths and reads -------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.base}/{table}"

    def checkpoint_dir(self) -> str:
        """The cluster's shared checkpoint folder, else one inside this run."""
        return checkpoint_root(self.spark, f"{self.base}/_checkpoints")

    def read(self, table: str, schema: T.StructType | None = None, version: int | None = None) -> DataFrame:
        """The table as of its latest ``version``, or an earlier one; with ``schema``, its columns only."""
        rows = self._rows(table, self._held(table, version))
        return rows.select(*schema.names) if schema is not None else rows

    def split_versions(self, table: str, before: int, after: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Rows stored for version ``before`` only, for the later ``after`` only, and for both.

        Rows that were written again count as different, even if they are equal.
        """
        old, new = self._held(table, before), self._held(table, after)
        both = F.col(LOAD).isin(sorted({w.load for w in old} & {w.load for w in new}))
        earlier, later = self._scan(table, old).where(self._stands(old)), self._scan(table, new).where(self._stands(new))
        stays = both & self._stands(new)
        return earlier.where(~stays).drop(LOAD), later.where(~both).drop(LOAD), earlier.where(stays).drop(LOAD)

    def _held(self, table: str, version: int | None) -> list[Row]:
        """The writes whose rows make up a version."""
        writes = [w for w in self._committed().get(table, []) if version is None or w.version <= version]
        if not writes:
            raise LookupError(f"{table} has no version to read in {self.base}")
        return writes[max(i for i, w in enumerate(writes) if i == 0 or not w.adds_to_table):]

    def exists(self, table: str) -> bool:
        """Whether a write to the table was completed."""
        return table in self._committed()

    def version(self, table: str) -> int:
        """The number of the table's latest version."""
        return self._committed()[table][-1].version

    def current(self, table: str, schema: T.StructType) -> DataFrame:
        """The table, or no rows before its first write."""
        return self.read(table, schema) if self.exists(table) else self.spark.createDataFrame([], schema)

    def labels(self, table: str) -> set[str]:
        """Labels of the table's writes."""
        return {w.label for w in self._committed().get(table, []) if w.label is not None}

    def history(self, table: str | None = None) -> DataFrame:
        """Audit rows, oldest first: one per write, as table versions."""
        rows = [w for writes in self._committed().values() for w in writes if table in (None, w.table_name)]
        return self.spark.createDataFrame(rows, AUDIT_SCHEMA).select(*HISTORY_COLUMNS).orderBy("table_name", "version")

    def _scan(self, table: str, writes: list[Row]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(writes[-1].table_schema)).add(LOAD, T.LongType())
        folders = [f"{self.path(table)}/{LOAD}={w.load}" for w in writes]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders)

    def _rows(self, table: str, writes: list[Row]) -> DataFrame:
        """The rows of these writes, without partitions that a later one of them replaced."""
        return self._scan(table, writes).where(self._stands(writes)).drop(LOAD)

    def _stands(self, writes: list[Row]) -> Column:
        """Whether no later one of these writes replaced the row's partition."""
        newest = {p: w.load for w in writes for p in w.replaced_partitions or []}
        if not newest:
            return F.lit(True)
        # Only partition columns are compared, so Spark skips replaced partitions without reading them.
        loads = F.create_map(*[F.lit(x) for pair in newest.items() for x in pair])
        return F.col(LOAD) >= F.coalesce(F.try_element_at(loads, _partition(writes[-1].partitioned_by)), F.lit(0))

    def written(self, table: str) -> DataFrame:
        """The rows that each write brought, with its ``version`` and ``label``: a table's past in one scan."""
        writes = self._committed()[table]
        of_load = lambda field: F.create_map(*[F.lit(x) for w in writes for x in (w.load, w[field])])[F.col(LOAD)]
        return self._scan(table, writes).withColumns({"version": of_load("version"), "label": of_load("label")}).drop(LOAD)

    # ---- writes ------------------------------------------------------------
    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                operation: str = CREATE) -> int:
        """Create or replace ``table``. ``df`` may be computed from the table itself."""
        return self._write(table, df, operation, partition_by, adds=False)

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
               label: str | None = None) -> int:
        """Add rows and leave existing rows alone (no de-duplication).

        With a ``label``, rows are added once: a write whose label the table already has is skipped.
        """
        if label is not None and label in self.labels(table):
            return 0
        return self._write(table, df, APPEND, partition_by, label=label)

    def append_new(self, table: str, df: DataFrame, key: list[str], partition_by: list[str] | None = None) -> int:
        """Add the rows whose ``key`` the table doesn't hold yet. Keys are distinct in ``df``; NULL equals NULL.

        So a load that runs again, on the same feed or a longer one, repeats no row.
        """
        if self.exists(table):
            held = self.read(table).select(*[F.col(k).alias(f"_held_{k}") for k in key])
            same = lambda rows: [rows[k].eqNullSafe(held[f"_held_{k}"]) for k in key]
            # First the keys of both: a small load then never shuffles the table.
            keys = df.select(*key)
            held = held.join(keys, same(keys), "left_semi")
            df = df.join(held, same(df), "left_anti")
        return self.append(table, df, partition_by)

    def overwrite_partitions(self, table: str, df: DataFrame, partition_by: list[str],
                             operation: str = OVERWRITE_PARTITIONS, emptied: DataFrame | None = None,
                             label: str | None = None) -> int:
        """Replace only the partitions that ``df`` has rows for. It may be computed from the table itself.

        Partitions that ``emptied`` names lose their old rows also where ``df`` brings no new ones.
        A write whose ``label`` the table already has is skipped.
        """
        if label is not None and label in self.labels(table):
            return 0
        return self._write(table, df, operation, partition_by, replaced=[df.limit(0) if emptied is None else emptied], label=label)

    def _write(self, table: str, df: DataFrame, operation: str, partition_by: list[str] | None,
               adds: bool = True, replaced: list[DataFrame] | None = None, label: str | None = None) -> int:
        writes = self._committed().get(table, [])
        # Numbered by time, so that the rows of an unfinished write never share a folder with others.
        now = dt.datetime.now(dt.timezone.utc)
        load = max([int(now.timestamp() * 1000), *[w.load + 1 for w in writes[-1:]]])
        obs = Observation(f"rows_{table}_{new_run_id()}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/{LOAD}={load}")
        # As Spark reads it back: partition columns come last.
        fields = [f for f in df.schema if f.name not in (partition_by or [])] + [df.schema[c] for c in partition_by or []]
        row = Row(*AUDIT_SCHEMA.names)(
            table, len(writes), operation, int(obs.get.get("rows", 0)), now, self.run_id, load,
            T.StructType(fields).json(), adds, partition_by, None, label)
        if replaced:
            names = [rows.select(_partition(partition_by).alias("p")) for rows in [self._rows(table, [row]), *replaced]]
            held = reduce(DataFrame.unionAll, names).distinct().collect()
            row = Row(**{**row.asDict(), "replaced_partitions": [r.p for r in held]})
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(AUDIT_TABLE))
        self._writes.setdefault(table, []).append(row)
        return row.rows_written

    def _committed(self) -> dict[str, list[Row]]:
        if self._writes is None:
            self._writes = {}
            try:
                audit = self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path(AUDIT_TABLE))
            except AnalysisException:
                return self._writes
            for row in audit.orderBy("table_name", "version").collect():
                self._writes.setdefault(row.table_name, []).append(row)
        return self._writes
