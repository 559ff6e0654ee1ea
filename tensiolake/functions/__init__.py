"""Column expressions: text parsing, recoding, banding and name cleaning."""

from tensiolake.functions.parsing import (
    date_from_yyyymmdd, decimal_from_text, int_from_text, month_start,
)
from tensiolake.functions.recode import (
    age_band, contains_recode, diagnosis_type_code, equals_flag,
)
