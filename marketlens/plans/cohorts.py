"""Trader cohorts and their stablecoin flows.

A cohort is a set of wallets: the makers and takers of some exchanges, or
the wallets a factory contract created (decoded from raw logs).  The
balance report follows one stablecoin through every cohort with a single
scan of the transfer table: each transfer is split into an inbound leg for
its recipient and an outbound leg for its sender, the legs are joined to
the de-duplicated ``(category, wallet)`` membership, and each cohort's own
block and time bounds are applied after the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import payload_word_tail, utc_day
from marketlens.operators.series import date_spine, running_total
from marketlens.sources.platforms import PlatformDirectory


@dataclass(frozen=True)
class CohortSpec:
    """One trader cohort of the balance report.

    ``source`` is ``'fills'`` (makers and takers of the platforms' exchanges)
    or ``'logs'`` (wallets created by the platform's wallet factory).
    Transfers count from ``min_block`` and ``since`` (both inclusive);
    ``calendar`` lays the cohort on a gap-free daily calendar.
    """

    category: str
    platforms: tuple[str, ...]
    source: str
    min_block: int
    since: dt.date
    calendar: bool = False


def trader_wallets(fills: DataFrame, directory: PlatformDirectory, platforms=None) -> DataFrame:
    """Distinct ``(platform, wallet)`` over makers and takers of the platforms' exchanges.

    Copies of a fill add nothing to a distinct set, so no de-duplication
    pass is needed before it; partial aggregation collapses busy wallets
    before the shuffle.
    """
    venue = directory.with_platform(fills.where(directory.is_role("contract_address", "exchange", platforms)),
                                    "contract_address", platforms=platforms)
    legs = venue.select("platform", F.explode(F.array("maker", "taker")).alias("wallet"))
    return legs.distinct()


def wallets_from_logs(logs: DataFrame, directory: PlatformDirectory, platform: str = "meridian",
                      word: int = 0) -> DataFrame:
    """Wallets created by a platform's wallet factory, decoded from raw log payloads.

    Keeps logs of the factory contract whose ``topic0`` is the factory's
    wallet-created event; the wallet is the last 20 bytes of the payload's
    ``word``-th 32-byte word.
    """
    factory = directory.one("wallet_factory", platform)
    picked = logs.where((F.col("contract_address") == F.lit(factory.address))
                        & (F.col("topic0") == F.lit(factory.event_topic)))
    return picked.select(payload_word_tail("data", word).alias("wallet")).distinct()


def cohort_members(fills: DataFrame, logs: DataFrame, directory: PlatformDirectory,
                   specs: Sequence[CohortSpec]) -> DataFrame:
    """Distinct ``(category, wallet)`` pairs of all cohorts; a wallet may be in several."""
    frames = []
    for spec in specs:
        if spec.source == "fills":
            w = trader_wallets(fills, directory, list(spec.platforms)).select("wallet")
        elif spec.source == "logs":
            w = wallets_from_logs(logs, directory, spec.platforms[0])
        else:
            raise ValueError(f"unknown cohort source {spec.source!r}")
        frames.append(w.select(F.lit(spec.category).alias("category"), "wallet"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def _bound_predicate(specs: Sequence[CohortSpec]):
    expr = None
    for s in specs:
        ok = ((F.col("block_number") >= F.lit(s.min_block))
              & (F.col("block_time") >= F.lit(dt.datetime.combine(s.since, dt.time()))))
        cond = F.col("category") == F.lit(s.category)
        expr = F.when(cond, ok) if expr is None else expr.when(cond, ok)
    return expr


def token_transfer_window(specs: Sequence[CohortSpec], token: bytes):
    """Loosest bounds over all cohorts, as a predicate that reaches the transfer scan."""
    return ((F.col("contract_address") == F.lit(token))
            & (F.col("block_number") >= F.lit(min(s.min_block for s in specs)))
            & (F.col("block_time") >= F.lit(dt.datetime.combine(min(s.since for s in specs), dt.time()))))


def cohort_transfers(transfers: DataFrame, members: DataFrame, specs: Sequence[CohortSpec]) -> DataFrame:
    """One row per transfer, cohort and direction within the cohort's bounds.

    ``transfers`` must already be one token's transfers, one row per event.
    A transfer between two members of one cohort yields both an ``'in'``
    and an ``'out'`` row.  Membership is de-duplicated first, so a wallet
    listed twice never multiplies rows.
    """
    legs = transfers.select(
        "tx_hash", "evt_index", "block_time", "block_number", "amount_usd",
        F.inline(F.array(F.struct(F.lit("in").alias("direction"), F.col("to").alias("wallet")),
                         F.struct(F.lit("out").alias("direction"), F.col("from").alias("wallet")))))
    cohorts = members.select("category", "wallet")
    joined = legs.join(cohorts, "wallet", "inner").where(_bound_predicate(specs))
    return joined.select("category", "direction", "tx_hash", "evt_index", "block_time", "amount_usd")


def signed_daily_flows(transfers: DataFrame) -> DataFrame:
    """Per cohort, day and direction: inflow as a positive sum, outflow as a negative one (not netted)."""
    grouped = (transfers.groupBy("category", utc_day("block_time").alias("day"), "direction")
               .agg(F.sum("amount_usd").alias("_sum")))
    return grouped.select("category", "day", "direction",
                          F.when(F.col("direction") == "out", -F.col("_sum")).otherwise(F.col("_sum"))
                          .alias("flow"))


def _calendar_flows(spark: SparkSession, flows: DataFrame, specs: Sequence[CohortSpec],
                    calendar_end) -> DataFrame:
    """Flow rows with calendar cohorts laid on a gap-free calendar (missing days and NULLs are 0).

    A zero row for every calendar day joins the flows by union and goes again
    where the day has flows, so ``flows`` is computed once.
    """
    rows = flows.select("category", "day", "flow", F.lit(True).alias("_moved"))
    for s in specs:
        if s.calendar:
            inside = F.col("day").between(F.lit(s.since), F.lit(calendar_end))
            other = F.col("category") != F.lit(s.category)
            rows = (rows.where(other | inside)
                    .withColumn("flow", F.when(other, F.col("flow")).otherwise(F.coalesce("flow", F.lit(0.0))))
                    .unionByName(date_spine(spark, s.since, calendar_end, "day").select(
                        F.lit(s.category).alias("category"), "day", F.lit(0.0).alias("flow"), F.lit(False).alias("_moved"))))
    any_moved = F.max("_moved").over(Window.partitionBy("category", "day"))
    return rows.withColumn("_any", any_moved).where("_moved or not _any").select("category", "day", "flow")


def trader_balances(spark: SparkSession, flows: DataFrame, specs: Sequence[CohortSpec],
                    calendar_end) -> DataFrame:
    """Running net flow per cohort: every flow row carries its cohort's end-of-day balance.

    Rows of one day share the balance (a RANGE frame), so a day with both
    inflow and outflow appears twice with the same value.
    """
    rows = _calendar_flows(spark, flows, specs, calendar_end)
    bal = running_total(rows, ["category"], "day", "flow", "Trader_USDT_Balance_USD")
    return bal.select(F.col("day").cast("timestamp_ntz").alias("day"), "category",
                      "Trader_USDT_Balance_USD")


def cohort_balance_daily(spark: SparkSession, flows: DataFrame, specs: Sequence[CohortSpec],
                         calendar_end) -> DataFrame:
    """One running balance per cohort and day (NULL flows count as 0)."""
    rows = _calendar_flows(spark, flows, specs, calendar_end)
    daily = rows.groupBy("category", "day").agg(F.sum(F.coalesce(F.col("flow"), F.lit(0.0))).alias("net"))
    bal = running_total(daily, ["category"], "day", "net", "balance")
    return bal.select("category", "day", "balance")
