"""School attendance as a factless event fact: a row is a student present
in a class on a day; an absence has no row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import date_key
from dimstar.operators.factless import factless_fact
from dimstar.sources import Feeds, Warehouse

FACT_KEY = ["date_key", "student_id", "class_id"]
FACT_COLUMNS = [*FACT_KEY, "teacher_id"]


def attendance_fact(scans: DataFrame) -> DataFrame:
    """Repeated scans collapse; the teacher is that of the group's earliest scan."""
    fact = factless_fact(scans, [date_key("attended_on").alias("date_key"), "student_id", "class_id"],
                         first={"teacher_id": F.col("teacher_id")},
                         order=F.struct(F.col("scanned_at"), F.col("scan_id")))
    return fact.select(*FACT_COLUMNS)


def attendance_fact_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append attendances that ``fact_attendance`` doesn't hold yet."""
    wh = warehouse or Warehouse(spark)
    wh.append_new("fact_attendance", attendance_fact(Feeds(spark, source_dir).class_attendance), FACT_KEY)
    return wh.read("fact_attendance").select(*FACT_COLUMNS)


def attendance_by_class_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct students present per class and day."""
    scans = Feeds(spark, source_dir).class_attendance
    return scans.groupBy(date_key("attended_on").alias("date_key"), "class_id").agg(
        F.countDistinct("student_id").alias("students_attended"))
