"""Recoding of categorical text into the codes the analytic tables use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_recode(c: str | Column, needle: str, yes: str, no: str) -> Column:
    """``yes`` when the text contains ``needle`` (case matters), otherwise ``no``, NULL included.

    Used for sex: text containing ``FEMENINO`` becomes ``F``, anything else ``M``.
    """
    return F.when(_col(c).contains(needle), F.lit(yes)).otherwise(F.lit(no))


def ordered_recode(c: str | Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """First rule whose needle the text contains wins; no match or NULL gives ``default``."""
    value = _col(c)
    expr = None
    for needle, code in rules:
        expr = (F.when(value.contains(needle), F.lit(code)) if expr is None
                else expr.when(value.contains(needle), F.lit(code)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Diagnosis type recoding: definitive, then presumptive, everything else (NULL included) other.
DIAGNOSIS_TYPE_RULES = [("DEFINITIVO", "D"), ("PRESUNTIVO", "P")]


def diagnosis_type_code(c: str | Column) -> Column:
    """``D`` when the text contains ``DEFINITIVO``, else ``P`` for ``PRESUNTIVO``, else ``R``."""
    return ordered_recode(c, DIAGNOSIS_TYPE_RULES, "R")


def equals_flag(c: str | Column, token: str) -> Column:
    """1 when the text equals ``token`` exactly, 0 otherwise (NULL included)."""
    return F.when(_col(c) == F.lit(token), F.lit(1)).otherwise(F.lit(0))


# Age bands used by the reports, as (label, lowest age, highest age) with inclusive bounds.
AGE_BANDS = [("< 30", None, 29), ("30-50", 30, 50), ("51-70", 51, 70), ("> 70", 71, None)]


def age_band(c: str | Column, null_label: str | None = "unknown") -> Column:
    """Label an integer age with its band.

    ``null_label`` names the band of a NULL age. With ``null_label=None`` a NULL age falls
    into the last band (``'> 70'``), which is how the pressure-by-age query has always
    counted unknown ages.
    """
    age = _col(c)
    expr = F.when(age.isNull(), F.lit(null_label)) if null_label is not None else None
    for label, low, high in AGE_BANDS[:-1]:
        cond = age <= high if low is None else age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][0]))
