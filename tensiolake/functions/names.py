"""Cleaning of column and table names coming from file headers and workbook sheets.

These run on schema metadata (a handful of strings per file), not on data rows.
"""

from __future__ import annotations

import re

# Accented letters folded when sheet names become table names.
SHEET_ACCENT_FOLD = {"á": "a", "é": "e", "í": "i", "ó": "o", "ú": "u", "ñ": "n"}
# Accented capitals whose letter the older header style keeps.
CAPITAL_ACCENT_FOLD = str.maketrans("ÁÉÍÓÚÑ", "AEIOUN")


def clean_fact_header(name: str) -> str:
    """Trim, turn each run of white space into ``_``, drop every character other than
    ``A-Z a-z 0-9 _`` and upper-case: ``' Código  Día '`` becomes ``CDIGO_DA``."""
    s = re.sub(r"\s+", "_", name.strip())
    return re.sub(r"[^A-Za-z0-9_]", "", s).upper()


def clean_catalog_header(name: str) -> str:
    """Like :func:`clean_fact_header`, but each single space becomes ``_``:
    ``' Código  Día '`` becomes ``CDIGO__DA``."""
    s = name.strip().replace(" ", "_")
    return re.sub(r"[^A-Za-z0-9_]", "", s).upper()


def clean_sheet_name(name: str) -> str:
    """Sheet name to table suffix: lower-case, trim, fold accents, spaces to ``_``,
    drop anything outside ``a-z 0-9 _``: ``'Diagnóstico'`` becomes ``diagnostico``."""
    s = name.lower().strip()
    s = "".join(SHEET_ACCENT_FOLD.get(ch, ch) for ch in s)
    s = s.replace(" ", "_")
    return re.sub(r"[^a-z0-9_]", "", s)


def fold_upper_accents_lower(name: str) -> str:
    """Older catalog style: like :func:`clean_catalog_header`, but accented capitals keep their
    letter and the result is lower-case (``' CÓDIGO Dx. '`` to ``'codigo_dx'``)."""
    return clean_catalog_header(name.translate(CAPITAL_ACCENT_FOLD)).lower()


def checked_names(names: list[str], cleaner) -> list[str]:
    """Clean every name and fail on an empty or colliding result."""
    cleaned = [cleaner(n) for n in names]
    for raw, new in zip(names, cleaned):
        if not new:
            raise ValueError(f"column name {raw!r} is empty after cleaning")
    seen: dict[str, str] = {}
    for raw, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(f"column names {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return cleaned
