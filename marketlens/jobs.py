"""Entry points: one function per report, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the chain tables as ``<name>.parquet``.
Each function reads what it needs, applies the report's parameters and
returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import profiling, sketches
from marketlens.plans import audits, cohorts, conduct, dashboard, flows, markets, markouts, models, platforms, pnl, summaries, trading
from marketlens.plans import wallets as _wallets
from marketlens.session import new_work_dir, save_table
from marketlens.sources import ingest as _ingest
from marketlens.sources.catalogue import catalogue_snapshot as _catalogue_snapshot
from marketlens.sources.chain import ChainTables
from marketlens.sources.fill_batches import load_fill_batches
from marketlens.sources.platforms import PlatformDirectory

SENTINEL_PLATFORM = "halcyon"
REGISTRY_PLATFORM = "meridian"
SENTINEL_SINCE = "2025-01-01"


class Context:
    """Tables and the platform directory of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = ChainTables(spark, data_dir)
        self.directory = PlatformDirectory.from_frame(self.tables.raw("platform_contracts"))

    def fills(self, columns=None, where=None) -> DataFrame:
        return self.tables.events("order_fills", columns, where)

    def transfers(self, columns=None, where=None) -> DataFrame:
        return self.tables.events("token_transfers", columns, where)

    def logs(self, columns=None, where=None) -> DataFrame:
        return self.tables.events("event_logs", columns, where)

    def registrations(self) -> DataFrame:
        return self.tables.raw("token_registrations")

    def metadata(self) -> DataFrame:
        return self.tables.raw("market_metadata")

    def pages(self) -> DataFrame:
        return self.tables.raw("catalogue_pages")

    def exchange_fills(self, platforms=None, columns=None) -> DataFrame:
        """Fills of the given platforms' exchanges, one row per event; the filter reaches the scan."""
        return self.fills(columns or markets.FILL_COLUMNS,
                          self.directory.is_role("contract_address", "exchange", platforms))


# -- markets: sentinel venue --------------------------------------------------

def latest_market_metadata(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.latest_market_metadata(ctx.metadata())


def token_market_map(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.token_market_map(ctx.registrations(), ctx.metadata(), ctx.directory, SENTINEL_PLATFORM)


def fills_sentinel_side(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.fills_sentinel_side(ctx.fills(markets.FILL_COLUMNS), ctx.directory)


def market_daily_sentinel(spark, data_dir):
    ctx = Context(spark, data_dir)
    report = markets.market_daily_sentinel(
        ctx.exchange_fills(SENTINEL_PLATFORM), ctx.registrations(), ctx.metadata(), ctx.directory,
        SENTINEL_PLATFORM, SENTINEL_SINCE)
    return markets.order_daily_report(report)


def report_preview(spark, data_dir):
    report = market_daily_sentinel(spark, data_dir)
    return report.orderBy(F.col("Day").desc(), F.col("Notional_Volume").desc(),
                          F.col("Market").asc()).limit(20)


# -- markets: registry venue --------------------------------------------------

def catalogue_snapshot(spark, data_dir):
    ctx = Context(spark, data_dir)
    return save_table(_catalogue_snapshot(ctx.pages()), "catalogue_snapshot")


def token_registry(spark, data_dir):
    ctx = Context(spark, data_dir)
    return save_table(markets.token_registry(ctx.registrations(), ctx.directory), "token_registry")


def registered_tokens(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.registered_tokens(ctx.registrations(), ctx.directory, REGISTRY_PLATFORM)


def token_condition_intervals(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.token_condition_intervals(ctx.registrations(), ctx.directory, REGISTRY_PLATFORM)


def fills_registry_side(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.fills_registry_side(ctx.exchange_fills(REGISTRY_PLATFORM), ctx.registrations(),
                                       ctx.directory, REGISTRY_PLATFORM)


def fills_asof_condition(spark, data_dir):
    ctx = Context(spark, data_dir)
    out = markets.fills_asof_condition(ctx.exchange_fills(REGISTRY_PLATFORM), ctx.registrations(),
                                       ctx.directory, REGISTRY_PLATFORM)
    return out.select("evt_tx_hash", "evt_index", "evt_block_number", "token_id", "condition_hex")


def market_daily_registry(spark, data_dir):
    ctx = Context(spark, data_dir)
    listings = _catalogue_snapshot(ctx.pages())
    report = markets.market_daily_registry(ctx.exchange_fills(REGISTRY_PLATFORM), ctx.registrations(),
                                           listings, ctx.directory, REGISTRY_PLATFORM)
    return markets.order_daily_report(report)


def market_daily_all_platforms(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.market_daily_all_platforms(ctx.exchange_fills(), ctx.registrations(), ctx.directory)


# -- trader cohorts -----------------------------------------------------------


BALANCE_COHORTS = (
    cohorts.CohortSpec("halcyon traders", ("halcyon",), "fills", 64_726_315, _dt.date(2025, 10, 21), True),
    cohorts.CohortSpec("quorra traders", ("quorra",), "fills", 38_737_994, _dt.date(2025, 11, 25)),
    cohorts.CohortSpec("meridian traders", ("meridian",), "logs", 38_737_994, _dt.date(2025, 12, 9)),
)
BALANCE_CALENDAR_END = _dt.date(2026, 1, 14)
REPORT_AS_OF = _dt.date(2026, 1, 14)
TVL_START = _dt.date(2025, 10, 15)
ACTIVITY_PLATFORMS = ("halcyon", "meridian", "quorra", "tessel")
FEE_PLATFORMS = ("halcyon", "meridian", "quorra")
TVL_PLATFORMS = ("halcyon", "meridian", "quorra")


def trader_wallets(spark, data_dir):
    ctx = Context(spark, data_dir)
    fills = ctx.tables.raw("order_fills").select("contract_address", "maker", "taker")
    return cohorts.trader_wallets(fills, ctx.directory)


def wallets_from_logs(spark, data_dir):
    ctx = Context(spark, data_dir)
    logs = ctx.tables.raw("event_logs").select("contract_address", "topic0", "data")
    return cohorts.wallets_from_logs(logs, ctx.directory, REGISTRY_PLATFORM)


def cohort_members(ctx: Context, specs=BALANCE_COHORTS) -> DataFrame:
    """The wallets of each balance cohort, from fills and creation logs."""
    fills = ctx.tables.raw("order_fills").select("contract_address", "maker", "taker")
    logs = ctx.tables.raw("event_logs").select("contract_address", "topic0", "data")
    return cohorts.cohort_members(fills, logs, ctx.directory, specs)


def _cohort_transfer_rows(ctx: Context, specs=BALANCE_COHORTS):
    members = cohort_members(ctx, specs)
    window = cohorts.token_transfer_window(specs, ctx.directory.collateral())
    transfers = ctx.transfers(["tx_hash", "evt_index", "block_time", "block_number", "from", "to",
                               "amount_usd"], window)
    return cohorts.cohort_transfers(transfers, members, specs)


def cohort_transfers(spark, data_dir):
    return _cohort_transfer_rows(Context(spark, data_dir))


def signed_daily_flows(spark, data_dir):
    return cohorts.signed_daily_flows(_cohort_transfer_rows(Context(spark, data_dir)))


def trader_balances(spark, data_dir):
    flows = cohorts.signed_daily_flows(_cohort_transfer_rows(Context(spark, data_dir)))
    out = cohorts.trader_balances(spark, flows, BALANCE_COHORTS, BALANCE_CALENDAR_END)
    return out.orderBy("day", "category")


def cohort_balance_daily(spark, data_dir):
    flows = cohorts.signed_daily_flows(_cohort_transfer_rows(Context(spark, data_dir)))
    return cohorts.cohort_balance_daily(spark, flows, BALANCE_COHORTS, BALANCE_CALENDAR_END)


# -- platform series and reports ----------------------------------------------

ACTIVITY_FILL_COLUMNS = ["evt_block_time", "evt_tx_hash", "contract_address", "maker", "taker",
                         "makerAssetId", "takerAssetId", "makerAmountFilled", "takerAmountFilled"]


def activity_series(spark, data_dir):
    ctx = Context(spark, data_dir)
    return platforms.activity_series(ctx.exchange_fills(None, ACTIVITY_FILL_COLUMNS), ctx.directory)


def platform_activity(spark, data_dir):
    return platforms.platform_activity(activity_series(spark, data_dir), ACTIVITY_PLATFORMS, REPORT_AS_OF)


def fee_series(spark, data_dir):
    ctx = Context(spark, data_dir)
    return platforms.fee_series(ctx.exchange_fills(None, ["evt_block_time", "contract_address", "fee"]),
                                ctx.directory)


def platform_fees(spark, data_dir):
    return platforms.platform_fees(fee_series(spark, data_dir), FEE_PLATFORMS, REPORT_AS_OF)


def _vault_transfers(ctx: Context, columns=("block_time", "from", "to", "amount_usd")):
    return ctx.transfers(list(columns), platforms.vault_transfer_filter(ctx.directory))


def tvl_series(spark, data_dir):
    ctx = Context(spark, data_dir)
    return platforms.tvl_series(_vault_transfers(ctx), ctx.directory)


def platform_tvl(spark, data_dir):
    return platforms.platform_tvl(tvl_series(spark, data_dir), TVL_PLATFORMS, TVL_START)


# -- trader and market analytics ---------------------------------------------


TRADE_FILL_COLUMNS = ["evt_block_time", "evt_block_number", "evt_index", "evt_tx_hash", "contract_address",
                      "maker", "taker", "makerAssetId", "takerAssetId", "makerAmountFilled", "takerAmountFilled"]


def _counted(ctx: Context, with_fee: bool = False):
    cols = TRADE_FILL_COLUMNS + (["fee"] if with_fee else [])
    return trading.counted_fills(ctx.exchange_fills(None, cols), ctx.directory)


def wallet_first_trade(spark, data_dir):
    out = trading.wallet_first_trade(_counted(Context(spark, data_dir)))
    return out.drop("maker_fills")


def daily_new_traders(spark, data_dir):
    return trading.daily_new_traders(_counted(Context(spark, data_dir)))


def weekly_retention(spark, data_dir):
    return trading.weekly_retention(_counted(Context(spark, data_dir)))


def top_traders(spark, data_dir):
    return trading.top_traders(trading.wallet_first_trade(_counted(Context(spark, data_dir))), 100)


def market_maker_share(spark, data_dir):
    return trading.market_maker_share(_counted(Context(spark, data_dir)))


def self_trade_daily(spark, data_dir):
    return trading.self_trade_daily(_counted(Context(spark, data_dir)))


def wash_trade_pairs(spark, data_dir):
    ctx = Context(spark, data_dir)
    return trading.wash_trade_pairs(ctx.exchange_fills(None, TRADE_FILL_COLUMNS), ctx.directory)


def _priced(ctx: Context):
    return trading.priced_fills(ctx.exchange_fills(None, TRADE_FILL_COLUMNS), ctx.directory)


def trader_pnl(spark, data_dir):
    ctx = Context(spark, data_dir)
    return pnl.trader_pnl(ctx.exchange_fills(None, TRADE_FILL_COLUMNS), ctx.directory)


def trade_markouts(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markouts.trade_markouts(ctx.exchange_fills(None, TRADE_FILL_COLUMNS), ctx.directory)


def similar_traders(spark, data_dir):
    ctx = Context(spark, data_dir)
    return conduct.similar_traders(pnl.share_trades(ctx.exchange_fills(None, TRADE_FILL_COLUMNS), ctx.directory))


def organic_volume(spark, data_dir):
    ctx = Context(spark, data_dir)
    funders = conduct.private_funders(wallet_funding_source(spark, data_dir), ctx.directory)
    return conduct.organic_volume(_counted(ctx), wash_trade_pairs(spark, data_dir), funders)


def token_daily_prices(spark, data_dir):
    return trading.token_daily_prices(_priced(Context(spark, data_dir)))


def token_hourly_ohlc(spark, data_dir):
    return trading.token_hourly_ohlc(_priced(Context(spark, data_dir)))


def wallet_token_positions(spark, data_dir):
    return trading.wallet_token_positions(_priced(Context(spark, data_dir)))


def fee_rate_profile(spark, data_dir):
    return trading.fee_rate_profile(_counted(Context(spark, data_dir), with_fee=True))


def hourly_activity_profile(spark, data_dir):
    return trading.hourly_activity_profile(_counted(Context(spark, data_dir)))


def rolling_7d_volume(spark, data_dir):
    return trading.rolling_7d_volume(spark, _counted(Context(spark, data_dir)))


def top_markets_daily(spark, data_dir):
    return trading.top_markets_daily(market_daily_all_platforms(spark, data_dir), 10)


def market_concentration(spark, data_dir):
    return trading.market_concentration(market_daily_all_platforms(spark, data_dir))


def market_lifecycle(spark, data_dir):
    ctx = Context(spark, data_dir)
    placed = markets.market_fills_all_platforms(ctx.exchange_fills(), ctx.registrations(), ctx.directory)
    return trading.market_lifecycle(placed)


def market_odds_daily(spark, data_dir):
    ctx = Context(spark, data_dir)
    return markets.market_odds_daily(ctx.exchange_fills(None, TRADE_FILL_COLUMNS), ctx.registrations(), ctx.directory)


def trader_migration_weekly(spark, data_dir):
    return trading.trader_migration_weekly(_counted(Context(spark, data_dir)))


def _dashboard_facts(ctx: Context):
    """Daily facts of the events between two days, for the stored series of the dashboard."""
    def facts(first, last):
        def between(time):
            until = F.col(time) < F.lit(_dt.datetime.combine(last + _dt.timedelta(1), _dt.time()))
            return until if first is None else until & (F.col(time) >= F.lit(_dt.datetime.combine(first, _dt.time())))

        fills = ctx.exchange_fills(None, [*ACTIVITY_FILL_COLUMNS, "fee"]).where(between("evt_block_time"))
        counted = platforms.counted_fills(fills, ctx.directory)
        return {"activity": platforms.daily_activity(counted), "traders": platforms.first_days(counted),
                "fees": platforms.daily_fees(fills, ctx.directory),
                "tvl": platforms.daily_vault_flows(_vault_transfers(ctx).where(between("block_time")), ctx.directory),
                "flows": cohorts.signed_daily_flows(_cohort_transfer_rows(ctx).where(between("block_time")))}

    return facts


def dashboard_refresh(spark, data_dir, as_of=REPORT_AS_OF, folder=None, rebuild=False):
    """Bring the dashboard's stored series in ``folder`` (default: a new one) to the date ``as_of``."""
    return dashboard.refresh(spark, folder or new_work_dir(spark, "dashboard"), _dashboard_facts(Context(spark, data_dir)),
                             BALANCE_COHORTS, as_of, rebuild)


def platform_market_share(spark, data_dir):
    return platforms.platform_market_share(activity_series(spark, data_dir))


SUMMARY_START = _dt.date(2025, 10, 1)
SUMMARY_END = _dt.date(2026, 1, 14)


def platform_daily_summary(spark, data_dir):
    return platforms.platform_daily_summary(spark, activity_series(spark, data_dir), fee_series(spark, data_dir),
                                            tvl_series(spark, data_dir), ACTIVITY_PLATFORMS, SUMMARY_START,
                                            SUMMARY_END)


def volume_anomaly_days(spark, data_dir):
    return platforms.volume_anomaly_days(activity_series(spark, data_dir))


# -- audits -------------------------------------------------------------------

def sentinel_drop_audit(spark, data_dir):
    ctx = Context(spark, data_dir)
    return audits.sentinel_drop_audit(ctx.exchange_fills(SENTINEL_PLATFORM), ctx.registrations(), ctx.metadata(),
                                      ctx.directory, SENTINEL_PLATFORM, SENTINEL_SINCE)


def registry_drop_audit(spark, data_dir):
    ctx = Context(spark, data_dir)
    listings = _catalogue_snapshot(ctx.pages())
    return audits.registry_drop_audit(ctx.exchange_fills(REGISTRY_PLATFORM), ctx.registrations(), listings,
                                      ctx.directory, REGISTRY_PLATFORM)


def duplicate_event_audit(spark, data_dir):
    ctx = Context(spark, data_dir)
    parts = [audits.duplicate_events(ctx.tables.raw("order_fills"), "order_fills",
                                     ["evt_tx_hash", "evt_index"], "evt_block_time"),
             audits.duplicate_events(ctx.tables.raw("token_transfers"), "token_transfers",
                                     ["tx_hash", "evt_index"], "block_time"),
             audits.duplicate_events(ctx.tables.raw("event_logs"), "event_logs",
                                     ["tx_hash", "log_index"], "block_time")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrival_profile(spark, data_dir):
    ctx = Context(spark, data_dir)
    fills = ctx.fills(["evt_block_time", "ingested_at"])
    transfers = ctx.transfers(["block_time", "ingested_at"])
    return (audits.arrival_lags(fills, "order_fills", "evt_block_time")
            .unionByName(audits.arrival_lags(transfers, "token_transfers", "block_time")))


def registration_conflicts(spark, data_dir):
    ctx = Context(spark, data_dir)
    return audits.registration_conflicts(markets.token_registry(ctx.registrations(), ctx.directory))


def catalogue_coverage(spark, data_dir):
    ctx = Context(spark, data_dir)
    return audits.catalogue_coverage(ctx.registrations(), _catalogue_snapshot(ctx.pages()), ctx.directory,
                                     REGISTRY_PLATFORM)


def market_metadata_history(spark, data_dir):
    return save_table(audits.market_metadata_history(Context(spark, data_dir).metadata()), "market_metadata_history")


def metadata_name_changes(spark, data_dir):
    return audits.metadata_name_changes(audits.market_metadata_history(Context(spark, data_dir).metadata()))


def token_first_trade_lag(spark, data_dir):
    ctx = Context(spark, data_dir)
    registry = markets.token_registry(ctx.registrations(), ctx.directory)
    fills = ctx.exchange_fills(None, ["evt_block_number", "evt_tx_hash", "evt_index", "contract_address",
                                      "makerAssetId", "takerAssetId"])
    return audits.token_first_trade_lag(registry, fills, ctx.directory)


# -- stablecoin flows ---------------------------------------------------------

def _usdx(ctx: Context, columns, extra=None):
    cond = F.col("contract_address") == F.lit(ctx.directory.collateral())
    if extra is not None:
        cond = cond & extra
    return ctx.transfers(columns, cond)


def _traders(ctx: Context):
    return cohorts.trader_wallets(ctx.tables.raw("order_fills").select("contract_address", "maker", "taker"),
                                  ctx.directory)


def stablecoin_daily_supply(spark, data_dir):
    ctx = Context(spark, data_dir)
    return flows.stablecoin_daily_supply(_usdx(ctx, ["block_time", "from", "to", "amount_raw"]))


def whale_transfers(spark, data_dir):
    ctx = Context(spark, data_dir)
    big = _usdx(ctx, ["tx_hash", "evt_index", "block_time", "from", "to", "amount_usd"],
                F.col("amount_usd") >= F.lit(flows.WHALE_USD))
    return flows.whale_transfers(big, _traders(ctx))


def wallet_funding_source(spark, data_dir):
    ctx = Context(spark, data_dir)
    transfers = _usdx(ctx, ["tx_hash", "evt_index", "block_number", "block_time", "from", "to", "amount_usd"])
    return flows.wallet_funding_source(transfers, _traders(ctx))


def _vault_legs(ctx: Context):
    transfers = ctx.transfers(["block_time", "from", "to", "amount_usd"],
                              platforms.vault_transfer_filter(ctx.directory))
    return flows.vault_legs(transfers, ctx.directory)


def vault_flow_breakdown(spark, data_dir):
    ctx = Context(spark, data_dir)
    return flows.vault_flow_breakdown(_vault_legs(ctx), _traders(ctx))


def trader_net_deposits(spark, data_dir):
    ctx = Context(spark, data_dir)
    return flows.trader_net_deposits(_vault_legs(ctx), _traders(ctx))


def deposit_trade_funnel(spark, data_dir):
    ctx = Context(spark, data_dir)
    paid = ctx.transfers(["block_time", "from", "to", "amount_usd"], platforms.vault_transfer_filter(ctx.directory)
                         & F.col("amount_raw").rlike("[1-9]"))
    fills = ctx.exchange_fills(None, ["evt_block_time", "contract_address", "maker", "taker"])
    return flows.deposit_trade_funnel(flows.vault_legs(paid, ctx.directory), fills, ctx.directory)


def cross_platform_wallets(spark, data_dir):
    return flows.cross_platform_wallets(_traders(Context(spark, data_dir)))


def cohort_overlap(spark, data_dir):
    ctx = Context(spark, data_dir)
    return flows.cohort_overlap(_traders(ctx), ctx.directory.platforms())


# -- profiles, sketches and samples -------------------------------------------


def describe_transfers(spark, data_dir):
    ctx = Context(spark, data_dir)
    return profiling.describe(ctx.tables.raw("token_transfers"), ["block_number", "evt_index", "amount_usd"])


def column_profile(spark, data_dir):
    return profiling.column_info(Context(spark, data_dir).tables.raw("order_fills"))


def approx_daily_users(spark, data_dir):
    ctx = Context(spark, data_dir)
    counted = platforms.counted_fills(ctx.exchange_fills(None, ACTIVITY_FILL_COLUMNS), ctx.directory)
    legs = counted.select("platform", "Day", F.posexplode(F.array("maker", "taker")).alias("_leg", "wallet"))
    return legs.groupBy("platform", "Day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("wallet", sketches.DEFAULT_LG_K)).cast("double")
        .alias("users_estimate"),
        F.count(F.when(F.col("_leg") == 0, 1)).cast("bigint").alias("fills"))


def approx_fill_size_quantiles(spark, data_dir):
    counted = _counted(Context(spark, data_dir))
    weekly = counted.withColumn("week", F.date_sub("day", (F.dayofweek("day") + 5) % 7))
    out = sketches.approx_quantiles(weekly, ["platform", "week"], "notional", [0.5, 0.9, 0.99],
                                    ["p50", "p90", "p99"])
    return out.withColumnRenamed("count", "fills")


STATS_RANGES = tuple((REPORT_AS_OF - _dt.timedelta(days - 1), REPORT_AS_OF) for days in (7, 30, 90))


def fill_stats_any_range(spark, data_dir, ranges=STATS_RANGES):
    """Statistics of fills over ranges of days, from stored daily summaries."""
    stored = save_table(summaries.daily_summaries(_counted(Context(spark, data_dir))), "daily_summaries")
    return summaries.stats_of_ranges(spark, stored, ranges)


def heavy_hitter_makers(spark, data_dir):
    counted = _counted(Context(spark, data_dir))
    hitters = sketches.frequent_items(counted, ["platform"], "maker", 0.01, "count_estimate")
    return hitters.select("platform", "maker", F.col("count_estimate").cast("bigint").alias("count_estimate"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def sampled_fills(spark, data_dir):
    ctx = Context(spark, data_dir)
    cols = ["evt_tx_hash", "evt_index", "evt_block_time", "contract_address", "maker", "taker", "makerAssetId",
            "takerAssetId", "makerAmountFilled", "takerAmountFilled", "fee"]
    fills = ctx.exchange_fills(None, cols)
    picked = sketches.bernoulli_sample(fills, ["evt_tx_hash", "evt_index"], SAMPLE_FRACTION, SAMPLE_SEED)
    tagged = picked.withColumn("platform", ctx.directory.platform_of("contract_address"))
    return tagged.select("evt_tx_hash", "evt_index", "platform", "evt_block_time", "maker", "taker", "makerAssetId",
                         "takerAssetId", "makerAmountFilled", "takerAmountFilled", "fee")


# -- ingest -------------------------------------------------------------------


def ingest_order_fills(spark, data_dir):
    ctx = Context(spark, data_dir)
    return _ingest.ingest_order_fills(spark, ctx.tables.path("order_fills"), ctx.directory)


def ingest_token_transfers(spark, data_dir):
    return _ingest.ingest_token_transfers(spark, ChainTables(spark, data_dir).path("token_transfers"))


def ingest_event_logs(spark, data_dir):
    return _ingest.ingest_event_logs(spark, ChainTables(spark, data_dir).path("event_logs"))


def fill_batch_load(spark, data_dir, folder=None):
    """Load the waiting fill batches into the fills table in ``folder`` (default: a new one) and return its log."""
    ctx = Context(spark, data_dir)
    loaded = load_fill_batches(spark, ctx.tables.raw("fill_batches"), ctx.directory, folder or new_work_dir(spark, "fills"))
    return loaded.read("restatements")


# -- wallet graphs ------------------------------------------------------------


def wallet_clusters(spark, data_dir):
    ctx = Context(spark, data_dir)
    transfers = _usdx(ctx, ["from", "to"])
    return _wallets.wallet_clusters(spark, transfers, _traders(ctx), ctx.directory)


def wallet_pagerank(spark, data_dir):
    ctx = Context(spark, data_dir)
    transfers = _usdx(ctx, ["from", "to", "amount_usd"])
    return _wallets.wallet_pagerank(spark, transfers)


# -- models -------------------------------------------------------------------


FORECAST_HORIZON = 14


def volume_forecast(spark, data_dir):
    return models.volume_forecast(activity_series(spark, data_dir), FORECAST_HORIZON)


def wallet_segments(spark, data_dir):
    return models.wallet_segments(models.wallet_features(_counted(Context(spark, data_dir))))
