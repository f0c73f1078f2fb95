"""Patient screening analytics on Spark.

Reads clinical visit records, checks them, grades blood pressure, the lipid panel and
fasting glucose against fixed thresholds, and reports the share of patients with high
blood pressure, high cholesterol or diabetes, and the share who are healthy.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down as it would for hand-written SQL.
The grading rules are for analytics, not medical advice.
"""

__version__ = "0.1.0"
