"""Runnable jobs: one function of (spark, root) per published query.

``root`` is a folder holding the input tables as ``<name>.parquet``.  Jobs
that materialise tables write them under a fresh folder inside the shared
``spark.checkpoint.dir`` and return what they wrote, read back; the others
return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.catalog import MarketData
from quoteflow.plans import analytics, history, ingest, monitoring, payloads, prices, quality, reports, staging, studies
from quoteflow.plans.corrections import correct_fact
from quoteflow.plans.refresh import refresh
from quoteflow.plans.contracts import CONTRACTS, DIM_DATE, DIM_SECURITY, conform, contract_differences, require_contract
from quoteflow.plans.publish import merge_fact, read_fact, write_checked_fact, write_fact
from quoteflow.plans.warehouse import Warehouse, after_all_deliveries, fact_differences
from quoteflow.session import exists, new_work_dir
from quoteflow.sources import archive
from quoteflow.sources.tables import write_table
from quoteflow.operators.upsert import merge_latest
from quoteflow.sources.raw import RAW_KEYS, SCHEMAS
from quoteflow.streaming.ingest import read_raw_items, start_archive_ingest
from quoteflow.streaming.prices import read_price_table, start_price_upsert
from quoteflow.streaming.sentiment import read_daily_sentiment, start_sentiment
from quoteflow.streaming.sources import table_stream

DEFAULT_CUTOFF = dt.datetime(2025, 12, 1, 0, 0, 0)
SCHEDULED_RUNS = (dt.datetime(2025, 11, 3, 6), dt.datetime(2025, 12, 1, 6), dt.datetime(2025, 12, 15, 6))


def _data(spark: SparkSession, root: str) -> MarketData:
    return MarketData(spark, root)


# Staging.
def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily bars, one per symbol and date from the latest delivery."""
    return _data(spark, root).stage_prices


def stage_technicals(spark: SparkSession, root: str) -> DataFrame:
    """Fetched indicators as a long (symbol, date, indicator, value) series."""
    return _data(spark, root).stage_technicals


def pivot_technicals(spark: SparkSession, root: str) -> DataFrame:
    """Fetched indicators, one row per symbol and date with eight columns."""
    return _data(spark, root).pivot_technicals


def stage_overview(spark: SparkSession, root: str) -> DataFrame:
    """Typed company fundamentals, one row per overview load."""
    return _data(spark, root).stage_overview


def latest_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's most recent overview load."""
    return _data(spark, root).latest_overview


def stage_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Typed earnings reports, one per symbol, fiscal date and report type."""
    return _data(spark, root).stage_earnings


def reported_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly reports with a report date (the events of the as-of join)."""
    return _data(spark, root).reported_earnings


def stage_news(spark: SparkSession, root: str) -> DataFrame:
    """Typed articles per requested symbol with the symbol's own score."""
    return _data(spark, root).stage_news


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Article count and mean sentiment per symbol and UTC date."""
    return _data(spark, root).daily_sentiment


def stage_macro(spark: SparkSession, root: str) -> DataFrame:
    """Three macro series as one long typed table."""
    return _data(spark, root).stage_macro


def dedupe_last(spark: SparkSession, root: str) -> DataFrame:
    """The last delivered earnings row per report key, record unparsed."""
    rows = _data(spark, root).earnings_rows
    return staging.latest_delivery(rows, ["symbol", "fiscal_date_ending", "report_type"])


# Prices and history.
def price_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return, range and volatility metrics per symbol and date."""
    return _data(spark, root).price_metrics


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct price dates with symbols priced and the global bounds."""
    return _data(spark, root).trading_calendar


def etf_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of each sector ETF on its own price rows."""
    return _data(spark, root).etf_returns


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """The newest 100 bars per symbol."""
    return prices.compact_history(_data(spark, root).stage_prices)


def fundamentals_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fundamentals history (SCD2), written as a table and read back."""
    md = _data(spark, root)
    path = new_work_dir(spark, "fundamentals_history")
    write_table(md.fundamentals_snapshot, path, sort_by=["symbol", "valid_from"])
    return spark.read.parquet(path).select(*history.HISTORY_COLUMNS)


def fundamentals_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Fundamentals history with the open end at 9999-12-31."""
    return _data(spark, root).fundamentals_intervals


def fundamentals_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every price row with the fundamentals version valid on its date."""
    return _data(spark, root).fundamentals_as_of


def earnings_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every price row with the latest earnings report published by then."""
    return _data(spark, root).earnings_as_of


def macro_daily(spark: SparkSession, root: str) -> DataFrame:
    """Macro series carried forward onto the trading calendar."""
    return _data(spark, root).macro_daily


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each active symbol-day's sector and its ETF's daily return."""
    return _data(spark, root).sector_performance


# Marts.
def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension, published as a table under its contract."""
    md = _data(spark, root)
    out = require_contract(md.dim_date, DIM_DATE, "dim_date")
    path = new_work_dir(spark, "dim_date")
    write_table(out, path)
    return conform(spark.read.parquet(path), DIM_DATE)


def dim_security(spark: SparkSession, root: str) -> DataFrame:
    """The security dimension, published after its key checks pass."""
    md = _data(spark, root)
    out = require_contract(md.dim_security, DIM_SECURITY, "dim_security")
    bad = quality.nulls_in(out, "dim_security", ["symbol", "is_active"], ["symbol"])
    dup = quality.repeated_keys(out, "dim_security", ["symbol"])
    if bad.limit(1).count() or dup.limit(1).count():
        raise quality.QualityGateError("dim_security: symbol must be unique and not null")
    path = new_work_dir(spark, "dim_security")
    write_table(out, path)
    return conform(spark.read.parquet(path), DIM_SECURITY)


def _with_staged_prices(spark: SparkSession, root: str, work: str) -> MarketData:
    """Market data whose staged prices are written once and shared."""
    md = _data(spark, root)
    md.materialize("stage_prices", f"{work}/stage_prices", ("symbol", "date"))
    return md


def daily_fact(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The flagship fact: contract-checked, written by month, read back.

    ``path`` is the folder to write to, a fresh one by default.  The counts of
    rows that break a rule lie beside the fact, in ``fact_checks``.
    """
    work = path or new_work_dir(spark, "daily_fact")
    md = _with_staged_prices(spark, root, work)
    write_checked_fact(spark, md.daily_fact, f"{work}/fact", quality.fact_rules())
    return read_fact(spark, f"{work}/fact")


def fact_incremental_merge(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Incremental fact load: the prior run is the fact of rows loaded before
    ``cutoff``; this run recomputes from the prior high-water date on."""
    work = new_work_dir(spark, "fact_incremental")
    target = f"{work}/target"
    prior = MarketData(spark, root, loaded_before=cutoff).daily_fact
    merge_fact(spark, target, prior, f"{work}/stage-prior")
    merge_fact(spark, target, _data(spark, root).daily_fact, f"{work}/stage-current")
    return read_fact(spark, target)


def fact_corrections(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, path: str | None = None) -> DataFrame:
    """What late deliveries restate in a stored fact, by symbol and month.

    ``path`` is the folder that keeps the fact, a fresh one by default.  Without
    a fact there, it is first built from the rows loaded before ``cutoff``.
    """
    work = path or new_work_dir(spark, "fact_corrections")
    before, after = MarketData(spark, root, loaded_before=cutoff), _data(spark, root)
    before.materialize("stage_prices", f"{work}/prices_before", ("symbol", "date"))
    after.materialize("stage_prices", f"{work}/prices_after", ("symbol", "date"))
    if not exists(spark, f"{work}/fact"):
        write_fact(before.daily_fact, f"{work}/fact")
    return correct_fact(spark, before, after, f"{work}/fact", f"{work}/work")


def fact_quarantine(spark: SparkSession, root: str, as_of: dt.date = quality.DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Publish the fact without faulty bars; returns those, with the reasons.

    Returns, ranges and volatility pass over the bars set aside, and an RSI
    outside 0 to 100 becomes null.  ``path`` is the folder to write to, a fresh
    one by default; it gets ``fact``, ``fact_checks`` and ``set_aside``.
    """
    work = path or new_work_dir(spark, "fact_quarantine")
    md = _with_staged_prices(spark, root, work)
    faults, rsi_fits = quality.bar_faults(as_of), F.col("rsi").between(0, 100)
    bars = md.stage_prices.select("symbol", "date", F.explode(faults).alias("reason"))
    values = md.pivot_technicals.where(~rsi_fits).select("symbol", "date", F.lit("rsi").alias("reason"))
    write_table(bars.unionByName(values), f"{work}/set_aside")

    sound = _data(spark, root)
    sound.__dict__["stage_prices"] = md.stage_prices.where(F.size(faults) == 0)
    sound.__dict__["pivot_technicals"] = md.pivot_technicals.withColumn("rsi", F.when(rsi_fits, F.col("rsi")))
    write_checked_fact(spark, sound.daily_fact, f"{work}/fact", quality.fact_rules(as_of))
    failed = [r.check_name for r in spark.read.parquet(f"{work}/fact_checks").where("failures > 0").collect()]
    if failed:
        raise quality.QualityGateError(f"the fact without faulty bars still fails {', '.join(failed)}")
    return spark.read.schema("symbol string, date date, reason string").parquet(f"{work}/set_aside")


def refresh_parity(spark: SparkSession, root: str, run_times: Sequence[dt.datetime] = SCHEDULED_RUNS) -> DataFrame:
    """Where the fact of a scheduled load departs from a full rebuild.

    The load runs at each of ``run_times`` and once after all deliveries, on
    tables that persist.  It never revisits dates before the fact's greatest
    one, so corrections that came late show up here.
    """
    source = _data(spark, root)
    store = Warehouse(spark, new_work_dir(spark, "scheduled_load"))
    last = after_all_deliveries(source)
    for run_time in (*run_times, *([last] if last else [])):
        store.load(source, run_time)
    rebuilt = store.data(source)
    rebuilt.materialize("stage_prices", f"{store.path}/work/rebuilt", ("symbol", "date"))
    return fact_differences(store.fact(), rebuilt.daily_fact)


def risk_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Risk mart: volatilities, beta, drawdowns, distance from the high."""
    return _data(spark, root).risk_monitor


def watchlist_daily(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist mart: daily and period-to-date returns, RSI, sentiment."""
    return _data(spark, root).watchlist_daily


# Reports.
def security_history(spark: SparkSession, root: str, symbol: str = reports.DEFAULT_SYMBOL) -> DataFrame:
    """Dashboard: one symbol's history."""
    return reports.security_history(_data(spark, root).daily_fact, symbol)


def latest_fundamentals(spark: SparkSession, root: str, symbol: str = reports.DEFAULT_SYMBOL) -> DataFrame:
    """Dashboard: the symbol's newest fact row with a market cap."""
    return reports.latest_fundamentals(_data(spark, root).daily_fact, symbol)


def recent_earnings(spark: SparkSession, root: str, symbol: str = reports.DEFAULT_SYMBOL) -> DataFrame:
    """Dashboard: the symbol's last eight distinct reports."""
    return reports.recent_earnings(_data(spark, root).daily_fact, symbol)


def latest_risk(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: each symbol's newest risk row."""
    return reports.latest_risk(_data(spark, root).risk_monitor)


def volatility_trend(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: both volatilities by symbol and date."""
    return reports.volatility_trend(_data(spark, root).risk_monitor)


def latest_performance(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: each symbol's newest watchlist row."""
    return reports.latest_performance(_data(spark, root).watchlist_daily)


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: all symbols on the latest date by signed return."""
    return reports.top_movers(_data(spark, root).watchlist_daily)


def news_window(spark: SparkSession, root: str, start: str = "2025-10-01", end: str = "2025-12-31") -> DataFrame:
    """Per symbol, the newest 1,000 articles published within a day range."""
    return reports.news_window(_data(spark, root).stage_news, start, end)


# Quality checks.
def _not_null_models(md: MarketData) -> dict:
    return {
        "stage_prices": (md.stage_prices, ["symbol", "date", "close"], ["symbol", "date"]),
        "stage_news": (md.stage_news, ["symbol", "url", "article_published_at"], ["symbol", "url"]),
        "stage_earnings": (
            md.stage_earnings,
            ["symbol", "fiscal_date_ending", "report_type"],
            ["symbol", "fiscal_date_ending", "report_type"],
        ),
        "stage_macro": (md.stage_macro, ["indicator", "period_date"], ["indicator", "period_date"]),
        "daily_fact": (md.daily_fact, ["symbol", "date", "close", "article_count"], ["symbol", "date"]),
        "dim_security": (md.dim_security, ["symbol", "is_active"], ["symbol"]),
    }


def _grains(md: MarketData) -> dict:
    return {
        "price_rows": (md.price_rows, ["symbol", "date"]),
        "indicator_rows": (md.indicator_rows, ["endpoint", "symbol", "date"]),
        "earnings_rows": (md.earnings_rows, ["symbol", "fiscal_date_ending", "report_type"]),
        "news_rows": (md.news_rows, ["symbol", "url"]),
        "macro_rows": (md.macro_rows, ["indicator", "date"]),
        "watchlist": (md.watchlist, ["symbol"]),
        "sector_etfs": (md.sector_etfs, ["sector"]),
        "daily_fact": (md.daily_fact, ["symbol", "date"]),
    }


def _accepted(md: MarketData) -> list:
    return [
        (md.stage_technicals, "stage_technicals", "indicator", quality.ACCEPTED_INDICATORS),
        (md.stage_earnings, "stage_earnings", "report_type", quality.ACCEPTED_REPORT_TYPES),
        (md.stage_news, "stage_news", "overall_sentiment_label", quality.ACCEPTED_SENTIMENT_LABELS),
    ]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns of staged and published tables."""
    return quality.check_not_null(_not_null_models(_data(spark, root)))


def check_unique_grain(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys in raw deliveries and published tables."""
    return quality.check_unique_grain(_grains(_data(spark, root)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists."""
    return quality.check_accepted_values(_accepted(_data(spark, root)))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact symbols or dates missing from their dimensions."""
    md = _data(spark, root)
    return quality.check_relationships(md.daily_fact, md.dim_security, md.dim_date)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range closes, RSI, article counts and dividend yields."""
    md = _data(spark, root)
    return quality.check_range(md.daily_fact, md.stage_overview)


def check_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose high and low contradict open, close or each other."""
    return quality.check_ohlc(_data(spark, root).stage_prices)


def check_volume(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars whose volume is missing or negative."""
    return quality.check_volume(_data(spark, root).stage_prices)


def check_accepted_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Latest overview sectors missing from the sector map, with row counts."""
    md = _data(spark, root)
    return quality.check_accepted_sectors(md.latest_overview, md.sector_etfs)


def check_no_future_dates(spark: SparkSession, root: str, as_of: dt.date = quality.DEFAULT_AS_OF) -> DataFrame:
    """Fact rows dated after ``as_of``."""
    return quality.check_no_future_dates(_data(spark, root).daily_fact, as_of)


def check_no_fabricated_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a score on a day without articles."""
    return quality.check_no_fabricated_sentiment(_data(spark, root).daily_fact)


def check_no_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping pairs of fundamentals versions."""
    return quality.check_no_overlap(_data(spark, root).fundamentals_intervals)


def source_freshness(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Staleness of the price feed: pass, warn past 36 h, error past 72 h."""
    return quality.source_freshness(_data(spark, root).price_rows, now)


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    """Differences between each published model's columns and its contract."""
    md = _data(spark, root)
    rows = []
    for model, contract in CONTRACTS.items():
        schema = getattr(md, model).schema
        for column, issue, expected, actual in contract_differences(schema, contract):
            rows.append((model, column, issue, expected, actual))
    schema = "model string, column_name string, issue string, expected string, actual string"
    return spark.createDataFrame(rows, schema)


def gate_checks(md: MarketData) -> dict[str, DataFrame]:
    """Every declared check with default parameters, by name."""
    return {
        "check_not_null": quality.check_not_null(_not_null_models(md)),
        "check_unique_grain": quality.check_unique_grain(_grains(md)),
        "check_accepted_values": quality.check_accepted_values(_accepted(md)),
        "check_relationships": quality.check_relationships(md.daily_fact, md.dim_security, md.dim_date),
        "check_range": quality.check_range(md.daily_fact, md.stage_overview),
        "check_ohlc": quality.check_ohlc(md.stage_prices),
        "check_no_future_dates": quality.check_no_future_dates(md.daily_fact),
        "check_no_fabricated_sentiment": quality.check_no_fabricated_sentiment(md.daily_fact),
        "check_no_overlap": quality.check_no_overlap(md.fundamentals_intervals),
    }


def _materialised(spark: SparkSession, root: str) -> MarketData:
    """Market data whose fact is written once and read back, so the checks
    and marts that all read it do not recompute its plan."""
    work = new_work_dir(spark, "fact")
    md = _with_staged_prices(spark, root, work)
    write_fact(md.daily_fact, f"{work}/fact")
    md.__dict__["daily_fact"] = read_fact(spark, f"{work}/fact")
    return md


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every check's failures and status, then the freshness status."""
    md = _materialised(spark, root)
    return quality.quality_gate(gate_checks(md), quality.source_freshness(md.price_rows))


# Payloads and ingest.
def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed document is usable for its endpoint, and why not."""
    return payloads.payload_validation(_data(spark, root).payloads)


def throttle_notice_flag(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that are rate-limit notices."""
    return payloads.throttle_notice_flag(_data(spark, root).payloads)


def failure_classify(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents as soft skips or hard failures."""
    return payloads.failure_classify(_data(spark, root).payloads)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: documents, rows loaded, hard failures and soft skips."""
    return payloads.ingest_summary(_data(spark, root).payloads)


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents as keyed raw rows, one table folder per endpoint.

    Existing raw rows under the run's folder are merged with the new items by
    the same ordering, so rerunning the same documents changes nothing.
    Rejected and incomplete documents are written to a quarantine table.
    """
    work = new_work_dir(spark, "ingest")
    return ingest.run_ingest(spark, _data(spark, root).payloads, f"{work}/raw", f"{work}/quarantine")


def ingest_selected(
    spark: SparkSession,
    root: str,
    symbols: str = " baaab, BAAAL,,qzsp ,BAAAB",
    endpoints: str = "prices,technicals,overview,earnings,news,economic",
    store: str | None = None,
) -> DataFrame:
    """Ingest the documents of chosen symbols and endpoints; one row per request.

    ``store`` is the folder of the raw tables that take in the rows; without
    one they start empty in a fresh folder.
    """
    requests = ingest.requested(spark, symbols, endpoints)
    return ingest.ingest_selected(spark, _data(spark, root).payloads, requests, store or new_work_dir(spark, "ingest_selected"))


def archive_write(spark: SparkSession, root: str) -> DataFrame:
    """Archive valid documents by endpoint, symbol and run date; list it."""
    docs = payloads.payload_validation(_data(spark, root).payloads).where("is_valid")
    path = new_work_dir(spark, "archive")
    archive.archive_write(docs, path)
    listed = archive.archive_scan(spark, path)
    return listed.select(F.col("source_key").alias("path"), "endpoint", "symbol", "dt", "payload")


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write the archive from the landed documents, then read it back."""
    docs = payloads.payload_validation(_data(spark, root).payloads).where("is_valid")
    path = new_work_dir(spark, "archive")
    archive.archive_write(docs, path)
    return archive.archive_scan(spark, path).select("endpoint", "symbol", "dt", "payload", "source_key")


def raw_price_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Replay delivered price rows into the keyed raw price table.

    The raw table starts empty (an absent table), the deliveries are merged
    newest-wins, and the table is written and read back.
    """
    md = _data(spark, root)
    work = new_work_dir(spark, "raw_prices")
    existing = md.table("price_rows").limit(0)
    merged = merge_latest(existing, md.price_rows, ["symbol", "date"], staging.DELIVERY_ORDER)
    write_table(merged, f"{work}/price_rows", sort_by=["symbol", "date"])
    return spark.read.parquet(f"{work}/price_rows")


def daily_refresh(
    spark: SparkSession, root: str, run_ts: dt.datetime | None = None, store: str | None = None
) -> DataFrame:
    """One scheduled run over what has arrived under ``root``; returns the run report.

    ``store`` is the folder whose tables persist between runs; without one, the
    run starts from nothing in a fresh folder.  ``run_ts`` defaults to the
    schedule's next 06:00 UTC slot after the latest load into the price table.
    """
    if run_ts is None:
        latest = _data(spark, root).price_rows.agg(F.max("loaded_at").cast("timestamp_ntz")).first()[0]
        if latest is None:
            latest = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        slot = dt.datetime(latest.year, latest.month, latest.day, 6, 0, 0)
        run_ts = slot if slot > latest else slot + dt.timedelta(days=1)
    return refresh(spark, root, store or new_work_dir(spark, "daily_refresh"), run_ts, gate_checks)


# Streaming.
def price_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the price deliveries into the keyed raw price table; read it."""
    work = new_work_dir(spark, "price_stream")
    stream = table_stream(spark, root, "price_rows", SCHEMAS["price_rows"])
    start_price_upsert(stream, f"{work}/table", f"{work}/checkpoint")
    return read_price_table(spark, f"{work}/table")


def sentiment_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stream the news deliveries into daily sentiment; read the result."""
    work = new_work_dir(spark, "sentiment_stream")
    stream = table_stream(spark, root, "news_rows", SCHEMAS["news_rows"])
    start_sentiment(stream, f"{work}/out", f"{work}/checkpoint")
    return read_daily_sentiment(spark, f"{work}/out")


def archive_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed documents into raw rows; read the resolved rows."""
    work = new_work_dir(spark, "archive_stream")
    stream = table_stream(spark, root, "payloads", SCHEMAS["payloads"])
    start_archive_ingest(stream, f"{work}/out", f"{work}/checkpoint")
    return read_raw_items(spark, f"{work}/out")


# Analytics.
def computed_rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-period RSI computed from closes."""
    return analytics.computed_rsi(_data(spark, root).stage_prices)


def computed_macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD (12, 26, 9) computed from closes."""
    return analytics.computed_macd(_data(spark, root).stage_prices)


def computed_adx(spark: SparkSession, root: str) -> DataFrame:
    """14-period ADX computed from high, low and close."""
    return analytics.computed_adx(_data(spark, root).stage_prices)


def computed_bollinger(spark: SparkSession, root: str) -> DataFrame:
    """20-period Bollinger bands computed from closes."""
    return analytics.computed_bollinger(_data(spark, root).stage_prices)


def rolling_beta(spark: SparkSession, root: str, index_symbol: str = analytics.DEFAULT_INDEX) -> DataFrame:
    """Rolling one-year beta against the index proxy."""
    return analytics.rolling_beta(_data(spark, root).price_metrics, index_symbol)


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Split- and dividend-adjusted closes."""
    return analytics.adjusted_prices(_data(spark, root).stage_prices)


def sector_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per day, each sector's share of active market cap."""
    return analytics.sector_concentration(_data(spark, root).daily_fact)


def sector_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Per day and sector, mean daily and month-to-date return."""
    return analytics.sector_heatmap(_data(spark, root).watchlist_daily)


def sector_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Per month, each sector ETF's return, rank among sectors and rank change."""
    md = _data(spark, root)
    return analytics.sector_rotation(md.etf_returns, md.sector_etfs)


def return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1%, 5% and 50% quantiles of daily returns per symbol."""
    return analytics.return_quantiles_approx(_data(spark, root).price_metrics)


def news_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct articles and symbols per source and month."""
    return analytics.news_reach_approx(_data(spark, root).stage_news)



# Watching the load.
def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of missing prices per symbol, and the request that fills them."""
    return monitoring.history_gaps(_data(spark, root).stage_prices)


def load_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Daily row volume of every raw table, with days far from usual flagged."""
    md = _data(spark, root)
    return monitoring.load_anomalies({name: md.table(name) for name in RAW_KEYS})


def refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests in the order and on the day to repeat them."""
    return monitoring.refetch_queue(_data(spark, root).payloads)


def snapshot_runs(spark: SparkSession, root: str, single_runs: int = 3) -> DataFrame:
    """What each daily snapshot run changed in a stored fundamentals history.

    The history is first filled with all but the newest ``single_runs`` days of
    loads, which are then applied one run at a time.
    """
    path = new_work_dir(spark, "snapshot_history")
    loads = history.daily_runs(_data(spark, root).stage_overview)
    day = F.to_date("loaded_at")
    days = sorted(r[0] for r in loads.select(day).distinct().orderBy(day.desc()).limit(single_runs).collect())
    filled = loads.where(day < days[0]) if days else loads
    history.apply_snapshot(spark, path, "before", filled)
    for run_date in days:
        history.apply_snapshot(spark, path, f"on-{run_date}", loads.where(day == F.lit(run_date)))
    return history.snapshot_log(history.stored_versions(spark, path))


# Studies.
def fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year and quarter of each active security's trading days."""
    md = _data(spark, root)
    return studies.fiscal_periods(md.stage_prices, md.watchlist, md.overview_loads, md.table("fiscal_year_ends"))


def macro_lookahead(spark: SparkSession, root: str) -> DataFrame:
    """Macro values attached to a day beside those known on it."""
    md = _data(spark, root)
    return studies.macro_lookahead(md.stage_prices, md.stage_macro, md.macro_rows)


def earnings_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Returns on and after each earnings report."""
    md = _data(spark, root)
    return studies.earnings_reaction(md.stage_prices, md.earnings_rows)


def sector_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily sector returns weighted by market value, against the sector ETFs."""
    md = _data(spark, root)
    return studies.sector_index(md.price_metrics, md.fundamentals_intervals, md.sector_etfs, md.etf_returns)


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns between every two active securities."""
    md = _data(spark, root)
    return studies.return_correlations(md.price_metrics, md.watchlist)


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of an active security from a peak."""
    md = _data(spark, root)
    return studies.drawdown_episodes(md.stage_prices, md.watchlist)
