"""As-of lookup by validity interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def validity_intervals(events: DataFrame, keys: Sequence[str], at: str, value: str,
                       start: str = "start_block", end: str = "end_block") -> DataFrame:
    """Turn point events into half-open validity intervals per key.

    One row per distinct ``(keys, at)``: ``value`` is the greatest value at
    that point (a deterministic tiebreak), ``start`` is the point and ``end``
    the next greater point of the same key (NULL for the last).  The window
    runs on the small event side only.
    """
    per_point = events.groupBy(*keys, at).agg(F.max(value).alias(value))
    w = Window.partitionBy(*keys).orderBy(at)
    return (per_point
            .withColumn(end, F.lead(at).over(w))
            .withColumnRenamed(at, start)
            .select(*keys, start, end, value))


def asof_join(facts: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str,
              value: str, how: str = "left", start: str = "start_block", end: str = "end_block") -> DataFrame:
    """Backward as-of join: attach the interval value valid at each fact's ``at``.

    An equi-join on ``keys`` plus the range condition ``start <= at < end``
    (open end when NULL).  Because intervals of one key never overlap, each
    fact matches at most one interval, so a left join neither multiplies
    nor drops facts.  Spark picks the join strategy from measured sizes.
    """
    side = intervals.select(*[F.col(k).alias(f"_iv_{k}") for k in keys],
                            F.col(start).alias("_iv_start"), F.col(end).alias("_iv_end"),
                            F.col(value).alias(value))
    cond = [facts[k] == side[f"_iv_{k}"] for k in keys]
    cond.append(side["_iv_start"] <= facts[at])
    cond.append(side["_iv_end"].isNull() | (facts[at] < side["_iv_end"]))
    joined = facts.join(side, cond, how)
    return joined.drop(*[f"_iv_{k}" for k in keys], "_iv_start", "_iv_end")
