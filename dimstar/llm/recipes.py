"""Exact deduplication: texts are compared by the chunks they consist of."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.storage import numbered

CHUNK = r"(?s).{512,4096}?(?<=\n|[.!?] )|.{1,4096}+"
"""A chunk ends after the first line or sentence end beyond 512 characters, or at 4,096. Where it ends
follows from the text around that place, so a passage mostly has the same chunks wherever it stands."""
SALTS = 64
"""Parts into which the rows of one group are dealt when they look up their group."""

DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _chunks(text: Column) -> Column:
    # To a regular expression all bytes that aren't UTF-8 are one and the same character.
    readable = F.when(F.is_valid_utf8(text), text).otherwise(F.concat(F.lit("\0"), F.hex(text)))
    return F.regexp_extract_all(readable, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def _verified_salt(texts: DataFrame) -> int:
    """A salt under which no two different chunks of ``texts`` share an identifier.

    Each distinct chunk is moved once, to be compared with those of the same identifier.
    """
    chunks = texts.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
    for salt in count():
        distinct = chunks.select(_identifier(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return salt


def exact_copies(documents: DataFrame) -> DataFrame:
    """Group the rows of (doc_id, text) by equal text; the row with the largest doc_id of each group stays.

    Chunks of texts are deduplicated to identifiers, verified to stand for one content each. Texts are then
    equal exactly where their lists of identifiers are, so only these lists are moved from there on.

    Returns for every row doc_id, ``keep_id`` (that of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``; other columns are left out. Null texts equal empty ones. One row of each group stays,
    also where rows repeat a doc_id; rows without one stay only where their whole group has none.
    """
    rows = numbered(documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    salt = _verified_salt(rows.select("text"))
    # Rows without an id come before all others.
    place = F.when(F.col("doc_id").isNull(), -1 - F.col("_row")).otherwise(F.col("_row"))
    recipes = rows.select(
        "doc_id", place.alias("place"), F.pmod(F.xxhash64("_row"), F.lit(SALTS)).alias("part"),
        F.transform(_chunks(F.col("text")), lambda chunk: _identifier(chunk, salt)).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    # Many rows may share a recipe. They find their group through one row for each part of them.
    parts = recipes.groupBy("recipe", "part").agg(F.max("place").alias("last"), F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = parts.groupBy("recipe").agg(F.max("last").alias("last"), F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    found = parts.select("recipe", "part").join(groups, "recipe")
    return recipes.join(found, ["recipe", "part"]).select(
        "doc_id", "keep_id", "group_size", (F.col("place") == F.col("last")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document the one that stays of all with its text, and how many they are."""
    return exact_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
