"""Splitting raw arrivals into rows fit for the fact and quarantined rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import warehouse as W
from starmart.plans.audits import fit_arrivals, quarantined_arrivals
from starmart.sources.feeds import join_path

QUARANTINE_FOLDER = "immigration_quarantine"
REPORT_FOLDER = "immigration_validation"


@dataclass
class ValidationResult:
    quarantine: DataFrame
    fact: W.LoadResult
    report: DataFrame


def validate_and_load(spark: SparkSession, raw: DataFrame, root: str) -> ValidationResult:
    """Write quarantined rows (all raw columns plus reason), load the rest into the fact.

    Returns the stored quarantine, the fact load, and the report stored beside them: one
    row with the number of raw rows kept for the fact and quarantined.
    """
    qpath = join_path(root, QUARANTINE_FOLDER)
    bad = quarantined_arrivals(raw)
    bad.write.mode("overwrite").parquet(qpath)
    stored_bad = spark.read.schema(bad.schema).parquet(qpath)
    fact = W.load_arrivals(spark, fit_arrivals(raw), root)
    quarantined = stored_bad.count()
    counts = [(raw.count() - quarantined, quarantined)]  # both from file footers alone
    report = spark.createDataFrame(counts, "kept_rows long, quarantined_rows long")
    rpath = join_path(root, REPORT_FOLDER)
    report.coalesce(1).write.mode("overwrite").parquet(rpath)
    return ValidationResult(stored_bad, fact, spark.read.schema(report.schema).parquet(rpath))
