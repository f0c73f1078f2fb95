"""Grouping and ordering of records and findings per record id and per patient.

Nothing here collects an unbounded group of raw rows: findings are counted per distinct
finding before they are gathered, and newest-row lookups are top-1 windows, which Spark
reduces on the map side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen import rules
from cohortscreen.functions.grades import findings_literal
from cohortscreen.functions.screening import BAND_FINDINGS, band_indexes
from cohortscreen.operators.validation import checked
from cohortscreen.rules import FINDING_ORDER
from cohortscreen.schemas import RECORD_COLUMNS, RESULT_COLUMNS


def _name_rank(name):
    # 1-based position in the result order; names outside it sort last.
    pos = F.array_position(F.array(*[F.lit(n) for n in FINDING_ORDER]), name).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(len(FINDING_ORDER) + 1))


# Result-order position of the name of each known finding.
_KNOWN_RANK = [FINDING_ORDER.index(f.name) + 1 for f in rules.KNOWN_FINDINGS]


def findings_by_record(findings: DataFrame) -> DataFrame:
    """Gather all findings of each record id into one list in result order, repeats kept.

    Findings are first counted per ``(recordId, finding)``: one of the 24 known findings
    is counted by its position in the known table, an integer, so the first shuffle moves
    no text; any other finding is counted by its text. Both aggregates combine on the map
    side, so a record id carried by very many rows reaches the final task as a few
    counted rows, and the list is rebuilt with ``array_repeat``. Within one name, known
    findings come first in band order, then others by text.
    """
    known = findings_literal(rules.KNOWN_FINDINGS)
    code = F.array_position(known, F.struct("name", "status", "interpretation")).cast("int")
    coded = findings.select("recordId", "name", "status", "interpretation", code.alias("code"))
    none = F.lit(None).cast("string")
    by_code = (
        coded.where(F.col("code") > 0)
        .groupBy("recordId", "code")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "recordId",
            F.element_at(F.array(*[F.lit(_KNOWN_RANK[i]) for i in range(len(rules.KNOWN_FINDINGS))]), F.col("code")).alias(
                "rank"
            ),
            "code",
            none.alias("name"),
            none.alias("status"),
            none.alias("interpretation"),
            "n",
        )
    )
    by_text = (
        coded.where(F.col("code") == 0)
        .groupBy("recordId", "name", "status", "interpretation")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "recordId",
            _name_rank(F.col("name")).alias("rank"),
            F.lit(len(rules.KNOWN_FINDINGS) + 1).alias("code"),
            "name",
            "status",
            "interpretation",
            "n",
        )
    )
    runs = by_code.unionByName(by_text).groupBy("recordId").agg(
        F.sort_array(F.collect_list(F.struct("rank", "code", "name", "status", "interpretation", "n"))).alias("runs")
    )

    def expand(r):
        finding = F.when(r["code"] <= len(rules.KNOWN_FINDINGS), F.element_at(known, r["code"])).otherwise(
            F.struct(r["name"].alias("name"), r["status"].alias("status"), r["interpretation"].alias("interpretation"))
        )
        return F.array_repeat(finding, r["n"].cast("int"))

    return runs.select("recordId", F.flatten(F.transform("runs", expand)).alias("healthResults"))


def attach_patient(grouped: DataFrame, records: DataFrame) -> DataFrame:
    """Inner equi-join of gathered findings to ``(id, patientId, timestamp)`` of the records.

    A record id carried by k records gives k rows, each with the findings of all k.
    """
    return _with_patient(grouped, records).select(*RESULT_COLUMNS)


def _with_patient(grouped: DataFrame, records: DataFrame) -> DataFrame:
    keys = records.select(F.col("id").alias("recordId"), "patientId", "timestamp")
    return grouped.join(keys, "recordId", "inner")


def newest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` per ``key``, as a top-1 window.

    Spark plans ``row_number() = 1`` with a per-partition group limit before the shuffle,
    so a key with very many rows sends one row per map task.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_cols])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_record(records: DataFrame) -> DataFrame:
    """Each patient's newest record: greatest timestamp, then greatest id."""
    return newest_per_key(records, "patientId", ["timestamp", "id"]).select(*RECORD_COLUMNS)


def latest_result(results: DataFrame) -> DataFrame:
    """Each patient's newest result: greatest timestamp, then greatest record id."""
    return newest_per_key(results, "patientId", ["timestamp", "recordId"]).select(*RESULT_COLUMNS)


def patient_history(records: DataFrame) -> DataFrame:
    """All records ordered by patient, then timestamp, then id.

    The history is a sorted table rather than one list per patient: a range-partitioned
    sort splits a patient with very many visits over several tasks.
    """
    return records.orderBy("patientId", "timestamp", "id")


def records_by_region(records: DataFrame) -> DataFrame:
    """All records ordered by exact region text, then id.

    As with :func:`patient_history`, a sorted table keeps each region together without one list
    that would have to hold a whole large region.
    """
    return records.select(*RECORD_COLUMNS).orderBy("region", "id")


def findings_by_record_of_records(records: DataFrame) -> DataFrame:
    """:func:`findings_by_record` of the graded findings of ``records``, without generating them.

    Each record's six findings are fixed by the band each measurement falls in, so the
    records are counted per ``(id, six band positions)`` (integers only, combined on the
    map side; a record id has at most as many such rows as there are band combinations),
    and each id's list is built from the constant finding tables. The result equals
    ``findings_by_record(all_findings(records))``, the same checks included.
    """
    return _bands_by_record(records).select("recordId", _findings_of_bands().alias("healthResults"))


def attach_patient_of_records(records: DataFrame) -> DataFrame:
    """:func:`attach_patient` of :func:`findings_by_record_of_records` to the same ``records``.

    The join sorts and holds each id's counted band positions; the lists of findings, many times
    as large, are built from them row by row afterwards.
    """
    attached = _with_patient(_bands_by_record(records), records)
    return attached.withColumn("healthResults", _findings_of_bands()).select(*RESULT_COLUMNS)


# Six band positions, each below 2**_BAND_BITS, are held in one integer.
_BAND_BITS = 3


def _bands_by_record(records: DataFrame) -> DataFrame:
    """Per record id, ``bands``: each combination of band positions among its records, and how often."""
    df = checked(records)
    ix = band_indexes(F.col("systolic"), F.col("diastolic"), F.col("cholesterol"), F.col("glucoseLvl"))
    packed = reduce(lambda a, b: a + b, [F.shiftleft(ix[name], _BAND_BITS * i) for i, name in enumerate(FINDING_ORDER)])
    counted = df.select(F.col("id").alias("recordId"), packed.alias("packed")).groupBy("recordId", "packed").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.groupBy("recordId").agg(F.collect_list(F.struct("packed", "n")).alias("bands"))


def _findings_of_bands() -> Column:
    """The list of findings, in result order, that the column ``bands`` stands for."""

    def measure(i: int, name: str) -> Column:
        table = findings_literal(BAND_FINDINGS[name])
        band = lambda b: F.shiftright(b["packed"], _BAND_BITS * i).bitwiseAND(F.lit(2**_BAND_BITS - 1))
        runs = F.array_sort(F.transform("bands", lambda b: F.struct(band(b).alias("band"), b["n"].alias("n"))))
        return F.flatten(
            F.transform(runs, lambda r: F.array_repeat(F.element_at(table, r["band"] + F.lit(1)), r["n"].cast("int")))
        )

    return F.concat(*[measure(i, n) for i, n in enumerate(FINDING_ORDER)])
