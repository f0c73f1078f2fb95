"""Tests on lists of findings.

A list holds a finding when some element equals it on all three fields, exact text.
Order and extra elements do not matter, so nothing here indexes by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscreen.functions.grades import finding_literal, findings_literal


def holds_any(findings: Column, candidates) -> Column:
    candidates = tuple(candidates)
    if len(candidates) == 1:
        test = F.array_contains(findings, finding_literal(candidates[0]))
    else:
        test = F.arrays_overlap(findings, findings_literal(candidates))
    # arrays_overlap is NULL when nothing matches and a NULL element is present.
    return F.coalesce(test, F.lit(False))


def meets(findings: Column, predicate) -> Column:
    """True when the list holds a finding of every group of ``predicate``."""
    return reduce(lambda a, b: a & b, [holds_any(findings, group) for group in predicate])
