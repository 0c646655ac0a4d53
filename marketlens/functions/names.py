"""Display names of markets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator after which a market title carries a category or outcome suffix.
TITLE_SEPARATOR = " - "


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def display_name(title_short, title) -> Column:
    """First non-empty of the short title and the title, cut before its first ``' - '``.

    Text is not trimmed.  NULL when both are NULL or empty.
    """
    chosen = F.coalesce(F.nullif(_col(title_short), F.lit("")), F.nullif(_col(title), F.lit("")))
    return F.substring_index(chosen, TITLE_SEPARATOR, 1)
