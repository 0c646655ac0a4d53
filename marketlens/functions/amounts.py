"""Amount expressions: raw base-10 token amounts with implied decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATERAL_DECIMALS = 18


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def raw_to_units(c, decimals: int = COLLATERAL_DECIMALS) -> Column:
    """Raw amount text as a double number of whole units (raw / 10**decimals).

    Casting to double first means 256-bit arithmetic is never needed; text
    that is not a number becomes NULL instead of failing the job.
    """
    return _col(c).try_cast("double") / F.lit(float(10 ** decimals))


def raw_to_exact_units(c, decimals: int = COLLATERAL_DECIMALS, integer_digits: int = 20) -> Column:
    """Raw amount text as an exact ``decimal(integer_digits + decimals, decimals)``.

    The decimal point is placed by string manipulation, so no digit is lost
    to floating point; sums of such decimals are exact to the last digit.
    A number with more than ``integer_digits`` whole digits fails the job,
    so that no amount leaves a sum unseen; text that is no number is NULL.
    """
    raw = _col(c)
    width = F.greatest(F.length(raw), F.lit(decimals + 1))
    padded = F.lpad(raw, width, "0")
    text = F.concat(
        F.substr(padded, F.lit(1), width - decimals),
        F.lit("."),
        F.substr(padded, width - decimals + 1, F.lit(decimals)),
    )
    exact = text.try_cast(f"decimal({integer_digits + decimals},{decimals})")
    too_large = F.raise_error(F.concat(F.lit("amount too large for exact sums: "), raw))
    return F.when(exact.isNull() & raw.rlike("^[0-9]+$"), too_large).otherwise(exact)
