"""Jobs over the ``health_records`` table of a table folder.

Each function takes a session and the folder holding ``<table>.parquet`` files and
returns the job's result as a DataFrame. Jobs that save output write it to a fresh folder
under the session's shared job folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscreen.operators import (
    breakdowns,
    demographics,
    grading,
    histories,
    profiles,
    quality,
    risk,
    timeline,
    trends,
    validation,
)
from cohortscreen.plans import screening
from cohortscreen.session import new_work_path
from cohortscreen.sources import results_io, tables


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.health_records(spark, folder)


def validate_blood_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Systolic and diastolic integers of every record; one bad pressure text fails the job."""
    return validation.validate_blood_pressure(_records(spark, folder))


def validate_cholesterol(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, after checking that all four lipid values are positive."""
    return validation.validate_cholesterol(_records(spark, folder))


def validate_glucose(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, after checking that fasting glucose is positive."""
    return validation.validate_glucose(_records(spark, folder))


def grade_blood_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return grading.grade_blood_pressure(_records(spark, folder))


def grade_total_cholesterol(spark: SparkSession, folder: str) -> DataFrame:
    return grading.grade_total_cholesterol(_records(spark, folder))


def grade_ldl(spark: SparkSession, folder: str) -> DataFrame:
    return grading.grade_ldl(_records(spark, folder))


def grade_hdl(spark: SparkSession, folder: str) -> DataFrame:
    return grading.grade_hdl(_records(spark, folder))


def grade_triglycerides(spark: SparkSession, folder: str) -> DataFrame:
    return grading.grade_triglycerides(_records(spark, folder))


def grade_lipid_panel(spark: SparkSession, folder: str) -> DataFrame:
    return grading.grade_lipid_panel(_records(spark, folder))


def grade_glucose(spark: SparkSession, folder: str) -> DataFrame:
    return grading.grade_glucose(_records(spark, folder))


def all_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Six findings per record, repeats kept."""
    return grading.all_findings(_records(spark, folder))


def findings_by_record(spark: SparkSession, folder: str) -> DataFrame:
    """All findings of each record id in one list, in result order."""
    return histories.findings_by_record_of_records(_records(spark, folder))


def attach_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Gathered findings joined back to patient and timestamp; merges findings of a reused id."""
    return histories.attach_patient_of_records(_records(spark, folder))


def patient_results(spark: SparkSession, folder: str) -> DataFrame:
    """One result per record with its own six findings."""
    return grading.patient_results(_records(spark, folder))


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    return histories.latest_record(_records(spark, folder))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Records ordered by patient and visit time."""
    return histories.patient_history(_records(spark, folder))


def records_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Records ordered by region text and id."""
    return histories.records_by_region(_records(spark, folder))


def patient_screening_flags(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.patient_screening_flags(_records(spark, folder))


def population_summary_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.population_summary_by_region(_records(spark, folder))


def population_summary_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.population_summary_by_gender(_records(spark, folder))


def population_summary_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.population_summary_by_age_band(_records(spark, folder))


def condition_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.condition_counts_rollup(_records(spark, folder))


def rescreening_due_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per region whose newest visit is over a year before the newest in the table."""
    return breakdowns.rescreening_due_by_region(_records(spark, folder))


def rescreening_due_by_gender_and_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The same coverage by gender and ten-year age band."""
    return breakdowns.rescreening_due_by_gender_and_age_band(_records(spark, folder))


def population_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The population's screening counts at the end of every month."""
    return trends.population_trend(_records(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose screening outcomes change once corrected records replace the stored ones."""
    return trends.correction_impact(_records(spark, folder), tables.record_arrivals(spark, folder))


def demographic_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results graded with limits for age and gender, and which findings they change."""
    return demographics.demographic_results(_records(spark, folder))


def diabetes_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The risk that each patient's next glucose result is positive, as seen a year before the newest visit."""
    return risk.diabetes_risk(_records(spark, folder))


def rescreening_due(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose newest visit is over a year before the newest in the table, for outreach."""
    return breakdowns.rescreening_due(_records(spark, folder))


def finding_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.finding_status_counts(_records(spark, folder))


def monthly_high_pressure_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.monthly_high_pressure_share(_records(spark, folder))


def quarterly_high_pressure_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Share of visit records with high blood pressure per region and calendar quarter."""
    return profiles.quarterly_high_pressure_share_by_region(_records(spark, folder))


def top_patients_by_visits(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_patients_by_visits(_records(spark, folder), k=100)


def records_per_patient_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.records_per_patient_histogram(_records(spark, folder))


def approx_patient_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_patient_count(_records(spark, folder))


def approx_patients_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_patients_by_region(_records(spark, folder))


def approx_glucose_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_glucose_quantiles_by_region(_records(spark, folder))


def crisis_readings(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.crisis_readings(_records(spark, folder))


def confirmed_diabetes_onset(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.confirmed_diabetes_onset(_records(spark, folder))


def diabetes_retest_needed(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.diabetes_retest_needed(_records(spark, folder))


def pressure_grade_changes(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.pressure_grade_changes(_records(spark, folder))


def pressure_grade_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (previous grade, grade) pairs over consecutive visits of each patient."""
    return timeline.pressure_grade_transitions(_records(spark, folder))


def worsening_patients(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.worsening_patients(_records(spark, folder))


def duplicate_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_record_ids(_records(spark, folder))


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_records(_records(spark, folder))


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_records(_records(spark, folder))


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Save one JSON result per record in a new folder and read the folder back."""
    out = new_work_path(spark, "results")
    records = _records(spark, folder)
    results_io.write_results(grading.patient_results(records), out, inputs=[folder])
    return results_io.read_results(spark, out)


def export_records_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Write records split into one subfolder per region and read the export back."""
    out = new_work_path(spark, "records-by-region")
    results_io.export_records_by_region(_records(spark, folder), out, inputs=[folder])
    return results_io.read_exported_records(spark, out)


def screen_population(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: check, grade, save results, and summarize the saved results."""
    out = new_work_path(spark, "screening")
    records = screening.read_records(spark, tables.table_path(folder, "health_records"))
    return screening.screen_records(records, out, inputs=[folder])
