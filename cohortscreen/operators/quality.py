"""Data-quality views: repeated rows, reused ids, and malformed saved results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen import rules
from cohortscreen.functions.grades import findings_literal
from cohortscreen.schemas import RECORD_COLUMNS


def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies."""
    return (
        records.groupBy(*RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per distinct row; rows that share an id but differ are all kept."""
    return records.select(*RECORD_COLUMNS).distinct()


def duplicate_record_ids(records: DataFrame) -> DataFrame:
    """Ids carried by two or more different rows.

    Three aggregations on shrinking keys (whole row, then id and patient, then id), each
    combining on the map side, so an id carried by very many rows never gathers its raw
    rows in one task.
    """
    distinct_rows = records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_patient = distinct_rows.groupBy("id", "patientId").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    per_id = per_patient.groupBy("id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("versions").cast("long").alias("versions"),
        F.count(F.lit(1)).alias("patients"),
    )
    return per_id.where(F.col("versions") >= 2)


def saved_result_problems(findings_col) -> F.Column:
    """Sorted list of the problems of one list of findings; empty when there are none.

    ``empty``: no elements. ``unknown_finding``: an element that is not one of the 24
    findings the graders produce. ``missing_name``: one of the six names is absent.
    ``repeated_name``: any name occurs more than once. ``out_of_order``: the elements with the six
    names are not in result order (equal names may stand together).
    """
    known = findings_literal(rules.KNOWN_FINDINGS)
    names = F.array(*[F.lit(n) for n in rules.FINDING_ORDER])
    hr = findings_col
    # One pass over the elements: position among the known findings (0 when unknown or
    # NULL) and position of the name in result order (0 for other names).
    codes = F.transform(hr, lambda x: F.coalesce(F.array_position(known, x), F.lit(0)))
    ranks = F.filter(
        F.transform(hr, lambda x: F.coalesce(F.array_position(names, x["name"]), F.lit(0))), lambda r: r > 0
    )
    unknown = F.array_contains(codes, F.lit(0))
    distinct_ranks = F.size(F.array_distinct(ranks))
    missing = distinct_ranks < len(rules.FINDING_ORDER)
    listed_names = F.filter(F.transform(hr, lambda x: x["name"]), lambda n: n.isNotNull())
    repeated = F.size(listed_names) > F.size(F.array_distinct(listed_names))
    out_of_order = ranks != F.array_sort(ranks)
    listed = F.filter(
        F.array(
            F.when(missing, F.lit("missing_name")),
            F.when(out_of_order, F.lit("out_of_order")),
            F.when(repeated, F.lit("repeated_name")),
            F.when(unknown, F.lit("unknown_finding")),
        ),
        lambda p: p.isNotNull(),
    )
    return F.when(F.size(hr) == 0, F.array(F.lit("empty"))).otherwise(listed)


def validate_saved_results(results: DataFrame) -> DataFrame:
    """Saved results whose lists are not the six known findings in result order."""
    return (
        results.select("patientId", "recordId", "timestamp", saved_result_problems(F.col("healthResults")).alias("problems"))
        .where(F.size("problems") > 0)
    )
