"""Tables that a scheduled load keeps between its runs.

Under one folder lie the raw tables, the fundamentals history, the fact and a
log of the runs.  A run takes in only what was delivered since the one before:

- raw tables are logs with one folder per run; readers keep the latest delivery
  of each key, so taking in a delivery never rewrites older ones;
- new articles are also kept typed and without their text, so that a run moves
  the text of new deliveries alone;
- the history gets the versions that new overview loads open or close;
- the fact is recomputed from its greatest date on, and only those months are
  written.

The log is written last.  A run that broke off can therefore be repeated: it
replaces its own folders and leads to the same tables.  A run that is in the log
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.catalog import MarketData
from quoteflow.operators import latest_per_key
from quoteflow.plans.contracts import FACT
from quoteflow.plans.history import HISTORY_COLUMNS, apply_snapshot, snapshot_runs, stored_versions
from quoteflow.plans.publish import merge_fact, read_fact
from quoteflow.plans.staging import DELIVERY_ORDER, daily_sentiment, stage_news, stage_overview
from quoteflow.session import exists
from quoteflow.sources.raw import RAW_KEYS, SCHEMAS

#: Run folders are named after the run's time, so that names sort by time.
RUN_NAME = "%Y%m%dT%H%M%S%f"
#: Columns of the typed articles; ``run`` is the folder of the run that wrote a row.
ARTICLES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("article_published_at", T.TimestampType()),
        T.StructField("ticker_sentiment_score", T.DoubleType()),
        T.StructField("overall_sentiment_score", T.DoubleType()),
        T.StructField("run", T.StringType()),
    ]
)
#: Numbers of two facts are equal up to this share of the larger one, or this much below 1.
TOLERANCE = 1e-9


class Warehouse:
    """The tables of a scheduled load under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last_run(self) -> dt.datetime | None:
        """The time of the latest run in the log."""
        if not exists(self.spark, f"{self.path}/runs"):
            return None
        name = self.spark.read.schema("name string, rows long, run string").parquet(f"{self.path}/runs").agg(F.max("run")).first()[0]
        return dt.datetime.strptime(name, RUN_NAME)

    def take_in(self, deliveries: Mapping[str, DataFrame], run_time: dt.datetime) -> dict[str, int]:
        """Add the rows loaded since the last run and before ``run_time``; returns how many each table got."""
        since, taken = self.last_run(), {}
        for name in RAW_KEYS:
            loaded = F.col("loaded_at")
            new = deliveries[name].where(loaded < F.lit(run_time).cast("timestamp"))
            if since is not None:
                new = new.where(loaded >= F.lit(since).cast("timestamp"))
            folder = f"{self.path}/raw/{name}/run={run_time.strftime(RUN_NAME)}"
            new.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(folder)
            taken[name] = self.spark.read.schema(SCHEMAS[name]).parquet(folder).count()
        return taken

    def deliveries(self, name: str) -> DataFrame:
        """Every row that a raw table was ever given."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.path}/raw/{name}").select(*SCHEMAS[name].fieldNames())

    def raw(self, name: str) -> DataFrame:
        """A raw table: the latest delivery of each key, or all loads of the overviews."""
        rows = self.deliveries(name)
        return rows if name == "overview_loads" else latest_per_key(rows, RAW_KEYS[name], DELIVERY_ORDER)

    def update_history(self, run_time: dt.datetime) -> None:
        """Apply the overview loads that this run took in to the fundamentals history."""
        run = run_time.strftime(RUN_NAME)
        loads = self.spark.read.schema(SCHEMAS["overview_loads"]).parquet(f"{self.path}/raw/overview_loads/run={run}")
        apply_snapshot(self.spark, f"{self.path}/history", run, snapshot_runs(stage_overview(loads)))

    def update_articles(self, run_time: dt.datetime) -> None:
        """Keep the articles that this run took in, typed, each in its latest delivery; the first time, all articles."""
        run, path = run_time.strftime(RUN_NAME), f"{self.path}/articles"
        new = self.deliveries("news_rows")
        if exists(self.spark, path) and not self.spark.read.schema(ARTICLES).parquet(path).where(F.col("run") < run).isEmpty():
            new = self.spark.read.schema(SCHEMAS["news_rows"]).parquet(f"{self.path}/raw/news_rows/run={run}")
        stage_news(new).select(*ARTICLES.fieldNames()[:-1]).write.mode("overwrite").parquet(f"{path}/run={run}")

    def articles(self) -> DataFrame:
        """The latest delivery of every article; no two runs took in deliveries of the same time."""
        kept = self.spark.read.schema(ARTICLES).parquet(f"{self.path}/articles").drop("run")
        return latest_per_key(kept, RAW_KEYS["news_rows"], ["loaded_at"])

    def history(self) -> DataFrame:
        """The fundamentals history."""
        return stored_versions(self.spark, f"{self.path}/history").select(*HISTORY_COLUMNS)

    def data(self, lists: MarketData) -> MarketData:
        """The stored tables with all models over them; ``lists`` has the watchlist and the sector map."""
        tables = {name: self.deliveries(name) for name in RAW_KEYS}  # staging keeps the latest of each key
        found = MarketData(self.spark, lists.root, tables=tables | {name: lists.table(name) for name in ("watchlist", "sector_etfs")})
        found.__dict__["fundamentals_snapshot"] = self.history()
        found.__dict__["daily_sentiment"] = daily_sentiment(self.articles())
        return found

    def update_fact(self, data: MarketData, run_time: dt.datetime) -> None:
        """Recompute the fact from its greatest date on."""
        work = f"{self.path}/work/run={run_time.strftime(RUN_NAME)}"
        data.materialize("stage_prices", f"{work}/stage_prices", ("symbol", "date"))
        merge_fact(self.spark, f"{self.path}/fact", data.daily_fact, f"{work}/fact")

    def fact(self) -> DataFrame:
        """The stored fact."""
        return read_fact(self.spark, f"{self.path}/fact")

    def log_run(self, run_time: dt.datetime, taken: Mapping[str, int]) -> None:
        """Close a run; from now on it counts as done."""
        folder = f"{self.path}/runs/run={run_time.strftime(RUN_NAME)}"
        self.spark.createDataFrame(list(taken.items()), "name string, rows long").coalesce(1).write.mode("overwrite").parquet(folder)

    def load(self, source: MarketData, run_time: dt.datetime) -> bool:
        """One scheduled load of what ``source`` holds; False if such a run was done before."""
        last = self.last_run()
        if last is not None and run_time <= last:
            return False
        taken = self.take_in({name: source.table(name) for name in RAW_KEYS}, run_time)
        self.update_history(run_time)
        self.update_articles(run_time)
        self.update_fact(self.data(source), run_time)
        self.log_run(run_time, taken)
        return True


def after_all_deliveries(source: MarketData) -> dt.datetime | None:
    """The first moment at which everything in the raw tables has been loaded; None without any row."""
    latest = [source.table(name).agg(F.max("loaded_at").alias("at")) for name in RAW_KEYS]
    every = latest[0]
    for one in latest[1:]:
        every = every.union(one)
    last = every.agg(F.max("at").cast("timestamp_ntz")).first()[0]
    return None if last is None else last + dt.timedelta(microseconds=1)


def fact_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Where a stored fact departs from a rebuilt one: a row per symbol and date.

    ``kind`` is ``missing`` when the stored fact lacks the row, else ``changed``,
    with the differing columns in alphabetical order.
    """
    keys = ["symbol", "date"]
    fields = sorted((f for f in FACT if f.name not in keys), key=lambda f: f.name)

    def differs(field) -> F.Column:
        a, b = F.col("_stored")[field.name], F.col("_rebuilt")[field.name]
        if field.dataType.typeName() != "double":
            return ~a.eqNullSafe(b)
        apart = F.abs(a - b) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(apart)

    held = lambda fact, name: fact.select(*keys, F.struct(*[f.name for f in fields]).alias(name))
    both = held(rebuilt, "_rebuilt").join(held(stored, "_stored"), keys, "full")
    changed = F.array_compact(F.array(*[F.when(differs(f), F.lit(f.name)) for f in fields]))
    kind = F.when(F.col("_stored").isNull(), "missing").otherwise("changed")
    found = both.select(*keys, kind.alias("kind"), F.when(F.col("_stored").isNotNull(), changed).alias("changed_columns"))
    return found.where("kind = 'missing' or size(changed_columns) > 0")
