"""Audit of document filters: what each of them removes, in every order in which they can be applied."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.storage import stored

FILTERS = "ABCDE"
"""A: few words, B: repetitive words, C: many capitals, D: symbols, E: an earlier document has the text."""
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _judged(documents: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of every document; ``failed`` has one bit per filter, in order of FILTERS."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    fails = (
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    )
    rows = stored(documents.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
        reduce(Column.__add__, [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails)]).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ))
    # The join is on doc_id too, so that the rows of a text which many documents share go to many tasks.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(repeats, 1 << len(fails)).otherwise(0)).alias("failed")
    )


def _walk(orders: Column) -> Column:
    """What one cell (documents of one part that fail the same filters) adds to every step of every order."""

    def step(state: Column, bit: Column) -> Column:
        fails, here = F.col("failed").bitwiseAND(bit) != 0, state["here"]
        counted = {
            "kept": (here & ~fails, "n"), "removed": (here & fails, "n"), "redundant": (~here & fails, "n"),
            "unique_fails": (F.col("failed") == bit, "n"), "good_lost": (here & fails, "good"), "toxic_lost": (here & fails, "toxic"),
        }
        measures = [F.when(counts, F.col(of)).otherwise(F.lit(0).cast("long")).alias(name) for name, (counts, of) in counted.items()]
        return F.struct((here & ~fails).alias("here"), F.concat(state["steps"], F.array(F.struct(bit.alias("bit"), *measures))).alias("steps"))

    nothing = F.lit(None).cast("array<struct<bit:int," + ",".join(f"{name}:bigint" for name in MEASURES) + ">>")
    start = F.struct(F.lit(True).alias("here"), F.coalesce(nothing, F.array()).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_orders(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every order of the filters ``names``, step by step, for every part.

    ``cells`` has one row per ``part`` and ``failed`` (bit i set where filter i fails), with the documents
    ``n`` and those of them that are ``good`` and ``toxic``. So the work depends on the cells, at most
    2**len(names) for each part, and not on the documents.
    """
    orders = list(permutations(range(len(names))))
    walked = cells.select("part", _walk(F.lit([[1 << i for i in order] for order in orders])).alias("steps"))
    add = lambda a, b: F.struct(a["bit"].alias("bit"), *[(a[name] + b[name]).alias(name) for name in MEASURES])
    merged = walked.groupBy("part").agg(F.collect_list("steps").alias("all")).select(
        "part", F.aggregate(F.slice("all", F.lit(2), F.size("all")), F.element_at("all", 1), lambda total, one: F.zip_with(total, one, add)).alias("steps")
    )
    removed_by = lambda bit: F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(s["bit"] == bit, s["removed"]).otherwise(0))
    shapley = F.map_from_arrays(F.lit([1 << i for i in range(len(names))]), F.array(*[removed_by(1 << i) for i in range(len(names))]))
    size = F.lit(len(names))
    order_names = F.lit(["".join(names[i] for i in order) for order in orders])
    return merged.select("part", shapley.alias("shapley"), F.posexplode("steps").alias("at", "s")).select(
        "part", F.get(order_names, F.floor(F.col("at") / size).cast("int")).alias("filter_order"), (F.col("at") % size + 1).alias("step"),
        *[f"s.{name}" for name in MEASURES], F.col("shapley")[F.col("s.bit")].alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters remove from (doc_id, source, text), in each of their 120 orders.

    A text fails A with fewer than 200 words, B when under half of its words are distinct, C when over 2 %
    of its characters are A-Z, D with any of ``#$%&*|``, and E when a document with a smaller doc_id has
    the same text, whether that one is removed or not.

    Returns, for each ``part`` (source; null is the empty string), ``filter_order`` and ``step``, the
    documents ``kept`` after this step, ``removed`` in it, ``redundant`` (they fail its filter but were
    removed before) and ``unique_fails`` (they fail no other), the removed ones that ``labels`` (doc_id,
    quality, toxic) call good or toxic, and ``shapley``: what the filter removes in all orders together.

    Null texts are empty. Rows without a doc_id neither repeat others nor are repeated, and have no label;
    rows that repeat the smallest doc_id of a text all pass E. Labels that repeat a doc_id count as good
    or toxic if one of them does. Without documents there are no parts and no rows.
    """
    mark = lambda column: F.max((F.col(column) == 1).cast("long"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(mark("quality").alias("good"), mark("toxic").alias("toxic"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).alias(column)
    cells = _judged(documents).join(marks, "doc_id", "left").groupBy("part", "failed").agg(F.count("*").alias("n"), total("good"), total("toxic"))
    return audit_orders(cells, FILTERS)


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents by source."""
    return audit_filters(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
