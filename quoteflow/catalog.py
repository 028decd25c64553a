"""A folder of input tables and the models derived from it.

``MarketData(spark, root)`` reads each raw table with its declared schema and
builds each model lazily, once per instance, so a job that needs the fact and
both marts composes them into shared plans instead of re-deriving inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.plans import history, marts, prices, staging
from quoteflow.session import ensure_utc
from quoteflow.sources.raw import read_table


class MarketData:
    """Raw tables under ``root`` and the staged, intermediate and mart models."""

    def __init__(self, spark: SparkSession, root: str, loaded_before=None, tables=None):
        """``loaded_before`` keeps only raw rows loaded before that instant, as a
        run at that time would have seen them; ``tables`` overrides inputs by
        name with DataFrames (for example freshly upserted raw tables)."""
        self.spark = ensure_utc(spark)
        self.root = root
        self.loaded_before = loaded_before
        self.overrides = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            df = self.overrides[name]
        else:
            df = read_table(self.spark, self.root, name)
        if self.loaded_before is not None and "loaded_at" in df.columns:
            df = df.where(F.col("loaded_at") < F.lit(self.loaded_before).cast("timestamp"))
        return df

    def materialize(self, name: str, path: str, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Write model ``name`` to ``path`` and use the written table from now on.

        A model read by several branches of one plan (staged prices feed the
        metrics, the as-of joins, the calendar and the ETF returns) is then
        computed once; the written table also cuts the lineage, so a lost
        executor recomputes from it rather than from the raw inputs.
        """
        df = getattr(self, name)
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        self.__dict__[name] = written
        return written

    # Raw inputs.
    @cached_property
    def price_rows(self) -> DataFrame:
        return self.table("price_rows")

    @cached_property
    def indicator_rows(self) -> DataFrame:
        return self.table("indicator_rows")

    @cached_property
    def overview_loads(self) -> DataFrame:
        return self.table("overview_loads")

    @cached_property
    def earnings_rows(self) -> DataFrame:
        return self.table("earnings_rows")

    @cached_property
    def news_rows(self) -> DataFrame:
        return self.table("news_rows")

    @cached_property
    def macro_rows(self) -> DataFrame:
        return self.table("macro_rows")

    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("payloads")

    @cached_property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    @cached_property
    def sector_etfs(self) -> DataFrame:
        return self.table("sector_etfs")

    # Staging.
    @cached_property
    def stage_prices(self) -> DataFrame:
        return staging.stage_prices(self.price_rows)

    @cached_property
    def stage_technicals(self) -> DataFrame:
        return staging.stage_technicals(self.indicator_rows)

    @cached_property
    def pivot_technicals(self) -> DataFrame:
        return staging.pivot_technicals(self.indicator_rows)

    @cached_property
    def stage_overview(self) -> DataFrame:
        return staging.stage_overview(self.overview_loads)

    @cached_property
    def latest_overview(self) -> DataFrame:
        return staging.latest_overview(self.overview_loads)

    @cached_property
    def stage_earnings(self) -> DataFrame:
        return staging.stage_earnings(self.earnings_rows)

    @cached_property
    def reported_earnings(self) -> DataFrame:
        return staging.reported_earnings(self.stage_earnings)

    @cached_property
    def stage_news(self) -> DataFrame:
        return staging.stage_news(self.news_rows)

    @cached_property
    def daily_sentiment(self) -> DataFrame:
        return staging.daily_sentiment(self.stage_news)

    @cached_property
    def stage_macro(self) -> DataFrame:
        return staging.stage_macro(self.macro_rows)

    # Intermediate.
    @cached_property
    def price_metrics(self) -> DataFrame:
        return prices.price_metrics(self.stage_prices)

    @cached_property
    def etf_returns(self) -> DataFrame:
        return prices.etf_returns(self.stage_prices, self.sector_etfs)

    @cached_property
    def trading_calendar(self) -> DataFrame:
        return prices.trading_calendar(self.stage_prices)

    @cached_property
    def fundamentals_snapshot(self) -> DataFrame:
        return history.fundamentals_snapshot(self.stage_overview)

    @cached_property
    def fundamentals_intervals(self) -> DataFrame:
        return history.fundamentals_intervals(self.fundamentals_snapshot)

    @cached_property
    def fundamentals_as_of(self) -> DataFrame:
        return history.fundamentals_as_of(self.stage_prices, self.fundamentals_intervals)

    @cached_property
    def earnings_as_of(self) -> DataFrame:
        return history.earnings_as_of(self.stage_prices, self.reported_earnings)

    @cached_property
    def macro_daily(self) -> DataFrame:
        return history.macro_daily(self.stage_prices, self.stage_macro)

    @cached_property
    def sector_performance(self) -> DataFrame:
        return marts.sector_performance(
            self.stage_prices, self.latest_overview, self.watchlist, self.sector_etfs
        )

    # Marts.
    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.stage_prices)

    @cached_property
    def dim_security(self) -> DataFrame:
        return marts.dim_security(self.watchlist, self.fundamentals_snapshot)

    @cached_property
    def daily_fact(self) -> DataFrame:
        return marts.daily_fact(
            self.price_metrics,
            self.watchlist,
            self.pivot_technicals,
            self.daily_sentiment,
            self.sector_performance,
            self.fundamentals_as_of,
            self.earnings_as_of,
            self.macro_daily,
        )

    @cached_property
    def risk_monitor(self) -> DataFrame:
        return marts.risk_monitor(self.daily_fact, self.dim_security)

    @cached_property
    def watchlist_daily(self) -> DataFrame:
        return marts.watchlist_daily(self.daily_fact, self.dim_security)
