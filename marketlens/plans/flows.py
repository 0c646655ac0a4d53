"""Stablecoin flows around traders and vaults: supply, whales, funding sources, deposits, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import epoch_seconds, raw_to_exact_units, utc_day, week_start
from marketlens.operators.profiling import exact_quantiles
from marketlens.operators.series import running_total
from marketlens.session import save_table
from marketlens.sources.platforms import PlatformDirectory

ZERO_ADDRESS = bytes(20)
WHALE_USD = 100_000.0


def stablecoin_daily_supply(transfers: DataFrame) -> DataFrame:
    """Daily minted, burned and net issuance of one token, with the running change in supply.

    Amounts are exact decimals built from the raw text, so sums are exact to
    the last digit before the final conversion to double.
    """
    amount = raw_to_exact_units("amount_raw")
    zero = F.lit(ZERO_ADDRESS)
    daily = transfers.groupBy(utc_day("block_time").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("from") == zero, amount)), F.lit(0).cast("decimal(38,18)")).alias("_minted"),
        F.coalesce(F.sum(F.when(F.col("to") == zero, amount)), F.lit(0).cast("decimal(38,18)")).alias("_burned"),
        F.count("*").cast("bigint").alias("transfers"))
    daily = daily.withColumn("_net", F.col("_minted") - F.col("_burned"))
    with_total = running_total(daily, [], "day", "_net", "_supply")
    return with_total.select("day", F.col("_minted").cast("double").alias("minted"),
                             F.col("_burned").cast("double").alias("burned"),
                             F.col("_net").cast("double").alias("net"),
                             F.col("_supply").cast("double").alias("supply_change"), "transfers")


def trader_platforms(traders: DataFrame) -> DataFrame:
    """Per trading wallet, the sorted distinct platforms it traded on."""
    return traders.groupBy("wallet").agg(F.array_sort(F.collect_set("platform")).alias("platforms"))


def whale_transfers(transfers: DataFrame, traders: DataFrame, threshold: float = WHALE_USD) -> DataFrame:
    """Large transfers with a trading wallet on either side, and the platforms of those traders."""
    big = transfers.where(F.col("amount_usd") >= F.lit(threshold))
    per_wallet = trader_platforms(traders)
    f = per_wallet.select(F.col("wallet").alias("_fw"), F.col("platforms").alias("_fp"))
    t = per_wallet.select(F.col("wallet").alias("_tw"), F.col("platforms").alias("_tp"))
    joined = (big.join(f, big["from"] == f["_fw"], "left").join(t, big["to"] == t["_tw"], "left")
              .where(F.col("_fw").isNotNull() | F.col("_tw").isNotNull()))
    empty = F.array().cast("array<string>")
    platforms = F.array_sort(F.array_distinct(F.concat(F.coalesce("_fp", empty), F.coalesce("_tp", empty))))
    return joined.select("tx_hash", "evt_index", "block_time", "from", "to", "amount_usd",
                         F.col("_fw").isNotNull().alias("from_is_trader"),
                         F.col("_tw").isNotNull().alias("to_is_trader"), platforms.alias("platforms"))


def wallet_funding_source(transfers: DataFrame, traders: DataFrame) -> DataFrame:
    """For each trader, the sender of its first incoming transfer (by block, index, hash) and when."""
    wallets = traders.select("wallet").distinct()
    incoming = transfers.where(F.col("from") != F.col("to")).join(
        wallets, transfers["to"] == wallets["wallet"], "left_semi")
    order = F.struct("block_number", "evt_index", "tx_hash")
    first = incoming.groupBy(F.col("to").alias("wallet")).agg(
        F.min_by(F.struct(F.col("from").alias("funder"), F.col("block_time").alias("first_funded_at"),
                          "amount_usd"), order).alias("_first"))
    return first.select("wallet", "_first.funder", "_first.first_funded_at", "_first.amount_usd")


def vault_legs(transfers: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Collateral transfers into or out of a platform vault, one row per vault side.

    Columns: platform, day, block_time, direction ('deposit' into the vault,
    'withdrawal' out of it), counterparty, amount_usd.  A vault sending to
    itself is excluded.
    """
    moves = transfers.where(F.col("from") != F.col("to")).select(
        "block_time", "amount_usd", F.inline(F.array(
            F.struct(F.col("to").alias("vault"), F.lit("deposit").alias("direction"),
                     F.col("from").alias("counterparty")),
            F.struct(F.col("from").alias("vault"), F.lit("withdrawal").alias("direction"),
                     F.col("to").alias("counterparty")))))
    tagged = directory.with_platform(moves, "vault", "vault")
    return tagged.select("platform", utc_day("block_time").alias("day"), "block_time", "direction",
                         "counterparty", "amount_usd")


def vault_flow_breakdown(legs: DataFrame, traders: DataFrame) -> DataFrame:
    """Daily deposits and withdrawals per vault, split by whether the counterparty trades there."""
    tr = (traders.select("platform", F.col("wallet").alias("counterparty"),
                                             F.lit(True).alias("_trader")))
    joined = legs.join(tr, ["platform", "counterparty"], "left")
    kind = F.when(F.col("_trader"), "trader").otherwise("other")
    return joined.groupBy("platform", "day", "direction", kind.alias("counterparty")).agg(
        F.count("*").cast("bigint").alias("transfers"), F.sum("amount_usd").alias("amount_usd"),
        F.countDistinct(F.col("counterparty")).cast("bigint").alias("wallets"))


def trader_net_deposits(legs: DataFrame, traders: DataFrame) -> DataFrame:
    """Per trader and platform: collateral deposited into and withdrawn from that platform's vault."""
    tr = traders.select("platform", F.col("wallet").alias("counterparty"))
    own = legs.join(tr, ["platform", "counterparty"], "inner")
    dep = F.col("direction") == "deposit"
    agg = own.groupBy("platform", F.col("counterparty").alias("wallet")).agg(
        F.coalesce(F.sum(F.when(dep, F.col("amount_usd"))), F.lit(0.0)).alias("deposited"),
        F.coalesce(F.sum(F.when(~dep, F.col("amount_usd"))), F.lit(0.0)).alias("withdrawn"),
        F.min(F.when(dep, F.col("block_time"))).alias("first_deposit_at"))
    return agg.select("platform", "wallet", "deposited", "withdrawn",
                      (F.col("deposited") - F.col("withdrawn")).alias("net"), "first_deposit_at")


def cross_platform_wallets(traders: DataFrame) -> DataFrame:
    """Wallets that traded on at least two platforms, with their sorted platforms."""
    per = trader_platforms(traders).withColumn("n_platforms", F.size("platforms").cast("int"))
    return per.where(F.col("n_platforms") >= 2)


def cohort_overlap(traders: DataFrame, platforms: list[str]) -> DataFrame:
    """Shared, exclusive and Jaccard overlap of trader sets for each pair of platforms.

    One aggregation over per-wallet platform sets computes every pair's
    counts at once (the platform list is configuration), so no wallet pairs
    or platform pairs are materialised per wallet.
    """
    per = trader_platforms(traders)
    names = sorted(platforms)
    aggs = [F.count(F.when(F.array_contains("platforms", p), 1)).alias(f"n_{i}") for i, p in enumerate(names)]
    pairs = []
    for i, a in enumerate(names):
        for j in range(i + 1, len(names)):
            b = names[j]
            aggs.append(F.count(F.when(F.array_contains("platforms", a) & F.array_contains("platforms", b), 1))
                        .alias(f"s_{i}_{j}"))
            pairs.append((i, j, a, b))
    totals = per.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("platform_a"), F.lit(b).alias("platform_b"),
                              F.col(f"s_{i}_{j}").alias("shared"), F.col(f"n_{i}").alias("_na"),
                              F.col(f"n_{j}").alias("_nb")) for i, j, a, b in pairs])
    out = totals.select(F.inline(rows)).where((F.col("_na") > 0) & (F.col("_nb") > 0))
    shared = F.col("shared")
    only_a = F.col("_na") - shared
    only_b = F.col("_nb") - shared
    return out.select("platform_a", "platform_b", shared.cast("bigint").alias("shared"),
                      only_a.cast("bigint").alias("only_a"), only_b.cast("bigint").alias("only_b"),
                      F.try_divide(shared, shared + only_a + only_b).alias("jaccard"))


def deposit_trade_funnel(legs: DataFrame, fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """How many wallets that first funded a platform in a week went on to trade there, how soon, and to withdraw.

    ``legs`` are the vault transfers of :func:`vault_legs` with an amount
    above zero, ``fills`` one row per event.  A wallet starts with its first
    deposit; the zero address and the platforms' own contracts don't count.
    """
    outside = ~F.col("counterparty").isin(ZERO_ADDRESS, *directory.all_addresses())
    moves = (legs.where(outside).groupBy("platform", F.col("counterparty").alias("wallet"))
             .agg(F.min(F.when(F.col("direction") == "deposit", F.col("block_time"))).alias("start"),
                  F.max(F.when(F.col("direction") == "withdrawal", F.col("block_time"))).alias("last_withdrawal"))
             .where(F.col("start").isNotNull()))
    moves = save_table(moves, "deposit_trade_funnel")
    trades = (directory.with_first_platform(fills, "contract_address")
              .select("platform", F.col("evt_block_time").alias("traded_at"), F.explode(F.array("maker", "taker")).alias("wallet")))
    after = F.col("traded_at") >= F.col("start")
    # An inner join lets Spark send the few wallets to the trades; those who never traded come back afterwards.
    traded = (moves.join(trades, ["platform", "wallet"]).groupBy("platform", "wallet")
              .agg(F.max(F.col("traded_at") < F.col("start")).alias("before"), F.min(F.when(after, F.col("traded_at"))).alias("next_fill")))
    reached = moves.join(traded, ["platform", "wallet"], "left").fillna(False, ["before"])
    cohorts = save_table(reached.select(
        "platform", week_start(utc_day("start")).alias("cohort_week"), "before",
        ((epoch_seconds("next_fill") - epoch_seconds("start")) / 3600).alias("hours"),
        F.coalesce(F.col("last_withdrawal") >= F.col("start"), F.lit(False)).alias("withdrew")), "deposit_trade_funnel")
    key = ["platform", "cohort_week"]
    medians = exact_quantiles(cohorts, key, "hours", [0.5]).select(*key, F.get("quantiles", F.lit(0)).alias("median_hours"))
    return (cohorts.groupBy(*key).agg(
        F.count(F.lit(1)).alias("depositors"), F.count_if("before").alias("traded_before"), F.count("hours").alias("traded"),
        F.count_if(F.col("hours") < 168).alias("traded_7d"), F.count_if("withdrew").alias("withdrew"))
        .join(medians, key, "left"))
