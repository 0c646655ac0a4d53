"""Which side of a fill pays collateral, and which outcome token it trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import canonical_token_id, raw_to_units

# Asset id that stands for the collateral token in fills.
COLLATERAL_ASSET_ID = "0"


def side_by_sentinel(fills: DataFrame, collateral_id: str = COLLATERAL_ASSET_ID,
                     token: str = "token_id", notional: str = "notional") -> DataFrame:
    """The side whose asset id is the sentinel pays collateral; the other side is the token.

    The maker is tested first, so a fill with the sentinel on both sides
    takes the maker's amount and token ``'0'``.  A fill with no sentinel
    side gets NULL token and notional.  Asset ids compare as text.
    """
    maker_pays = F.col("makerAssetId") == F.lit(collateral_id)
    taker_pays = F.col("takerAssetId") == F.lit(collateral_id)
    token_expr = F.when(maker_pays, F.col("takerAssetId")).when(taker_pays, F.col("makerAssetId"))
    amount = F.when(maker_pays, F.col("makerAmountFilled")).when(taker_pays, F.col("takerAmountFilled"))
    return (fills.withColumn(token, token_expr)
            .withColumn(notional, raw_to_units(amount)))


def unpivot_tokens(registrations: DataFrame, columns: Sequence[str] = ("token0", "token1"),
                   token: str = "token_id", outcome: str = "outcome") -> DataFrame:
    """One row per outcome token of each registration, with its slot index; duplicates kept."""
    others = [c for c in registrations.columns if c not in columns]
    pairs = F.array(*[F.struct(F.lit(i).alias(outcome), canonical_token_id(c).alias(token))
                      for i, c in enumerate(columns)])
    return registrations.select(*others, F.inline(pairs))


def registry_flags(fills: DataFrame, tokens: DataFrame, token_col: str = "token_id",
                   hot_ids: Sequence[str] = (COLLATERAL_ASSET_ID,), spread: int = 256) -> DataFrame:
    """Add ``maker_registered`` and ``taker_registered``: is each asset id a registered token?

    Membership is tested with two left joins against the distinct registered
    ids (text equality).  The collateral sentinel sits on one side of nearly
    every fill, so each of the ``hot_ids`` is joined under ``spread`` keys:
    a fill takes one of them by its event, a registered hot id has them all.
    """
    registered = tokens.select(F.col(token_col).alias("_tok")).where(F.col("_tok").isNotNull()).distinct()
    part = F.when(F.col("_tok").isin(*hot_ids), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    known = registered.select("_tok", F.explode(part).alias("_part"))
    event_part = F.pmod(F.xxhash64("evt_tx_hash", "evt_index"), F.lit(spread)).cast("int")

    out = fills
    for asset, flag in (("makerAssetId", "maker_registered"), ("takerAssetId", "taker_registered")):
        keyed = out.withColumn("_asset_part", F.when(F.col(asset).isin(*hot_ids), event_part).otherwise(0))
        hit = known.select(F.col("_tok").alias("_hit"), F.col("_part").alias("_hit_part"))
        out = (keyed.join(hit, (F.col(asset) == F.col("_hit")) & (F.col("_asset_part") == F.col("_hit_part")), "left")
               .withColumn(flag, F.col("_hit").isNotNull()).drop("_hit", "_hit_part", "_asset_part"))
    return out


def side_by_registry(fills: DataFrame, tokens: DataFrame, token_col: str = "token_id",
                     hot_ids: Sequence[str] = (COLLATERAL_ASSET_ID,)) -> DataFrame:
    """Keep fills with exactly one registered asset id; that asset is the token.

    The other side's amount becomes the notional (see :func:`registry_flags`
    for how membership is tested at scale).
    """
    flagged = registry_flags(fills, tokens, token_col, hot_ids)
    kept = flagged.where(F.col("maker_registered") != F.col("taker_registered"))
    token = F.when(F.col("maker_registered"), F.col("makerAssetId")).otherwise(F.col("takerAssetId"))
    amount = F.when(F.col("maker_registered"), F.col("takerAmountFilled")).otherwise(F.col("makerAmountFilled"))
    return (kept.withColumn(token_col, token)
            .withColumn("notional", raw_to_units(amount))
            .drop("maker_registered", "taker_registered"))
