"""Column expressions used by the reports.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never call back into Python per row.
"""

from marketlens.functions.ids import (
    canonical_token_id,
    condition_key_padded,
    condition_key_unpadded,
    hex_text,
    payload_word_tail,
)
from marketlens.functions.amounts import raw_to_units, raw_to_exact_units
from marketlens.functions.names import display_name
from marketlens.functions.time import day_start, epoch_seconds, hour_start, iso_weekday, utc_day, week_start

__all__ = [
    "canonical_token_id",
    "condition_key_padded",
    "condition_key_unpadded",
    "hex_text",
    "payload_word_tail",
    "raw_to_units",
    "raw_to_exact_units",
    "display_name",
    "day_start",
    "epoch_seconds",
    "hour_start",
    "utc_day",
    "week_start",
    "iso_weekday",
]
