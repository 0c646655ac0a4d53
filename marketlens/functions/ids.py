"""Identifier expressions: hex keys, 256-bit token ids and log payload slices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def hex_text(c, prefix: str = "") -> Column:
    """Render a binary column as lower-case hex, optionally with a prefix."""
    rendered = F.lower(F.hex(_col(c)))
    return F.concat(F.lit(prefix), rendered) if prefix else rendered


def condition_key_unpadded(c) -> Column:
    """Key of the versioned metadata: one leading lower-case ``0x`` removed, then lower-cased.

    An upper-case ``0X`` prefix is kept (and lower-cased), so such ids form
    keys of their own that never match a 64-digit hex condition id.
    """
    return F.lower(F.regexp_replace(_col(c), r"^0x", ""))


def condition_key_padded(c, width: int = 64) -> Column:
    """Key of the paged catalogue: lower-cased, one leading ``0x`` removed, left-padded to 64.

    ``lpad`` also cuts longer text to ``width`` characters.
    """
    return F.lpad(F.regexp_replace(F.lower(_col(c)), r"^0x", ""), width, "0")


def canonical_token_id(c) -> Column:
    """A 256-bit id as base-10 text without leading zeros (``'0'`` stays ``'0'``).

    Token ids do not fit any Spark numeric type, so they are compared as
    canonical text; this keeps neighbouring ids distinct.
    """
    return F.regexp_replace(_col(c), r"^0+(?=[0-9])", "")


def payload_word_tail(c, word: int = 0, length: int = 20) -> Column:
    """The last ``length`` bytes of the ``word``-th 32-byte word of a binary payload.

    An address in an ABI word is right-aligned, so bytes 13..32 (1-based)
    of the first word hold it.  Short payloads yield the bytes present.
    """
    return F.substring(_col(c), 32 * word + 33 - length, length)
