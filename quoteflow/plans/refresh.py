"""One scheduled refresh: ingest, freshness, snapshot, incremental fact, quality
gate and marts, in that order.

All tables persist between runs in a :class:`Warehouse`; a run takes in only
the documents and deliveries since the one before.  The marts are rewritten
when every check passes, and stay as they were when one fails.  Freshness is
reported and never stops the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.catalog import MarketData
from quoteflow.plans import quality
from quoteflow.plans.ingest import raw_tables
from quoteflow.plans.payloads import Ingested
from quoteflow.plans.warehouse import RUN_NAME, Warehouse
from quoteflow.sources.raw import RAW_KEYS, SCHEMAS
from quoteflow.sources.tables import write_table

REPORT_SCHEMA = "step string, status string, rows bigint, detail string"
MARTS = ("risk_monitor", "watchlist_daily")
STEPS = ("ingest", "freshness", "snapshot", "fact", "quality_gate", *MARTS)


def refresh(spark: SparkSession, root: str, path: str, run_ts: dt.datetime, gate_checks) -> DataFrame:
    """Run every step over what has arrived under ``root``; return the run report.

    ``path`` is the folder of the persistent tables and ``gate_checks(market_data)``
    returns the declared checks by name.  A run that was done before is reported
    as ``skipped`` and changes nothing.
    """
    base, store = MarketData(spark, root), Warehouse(spark, path)
    last = store.last_run()
    if last is not None and run_ts <= last:
        return spark.createDataFrame([(step, "skipped", 0, f"done up to {last}") for step in STEPS], REPORT_SCHEMA)
    steps: list[tuple[str, str, int, str]] = []

    # 1. Decompose the documents that have landed, and take in their rows with the other deliveries.
    landed = F.col("dt") < F.lit(run_ts).cast("timestamp")
    if last is not None:
        landed &= F.col("dt") >= F.lit(last).cast("timestamp")
    run = Ingested(base.payloads.where(landed))
    rejects = f"{path}/quarantine/run={run_ts.strftime(RUN_NAME)}"
    run.quarantine.write.mode("overwrite").parquet(rejects)
    rejected = spark.read.schema(run.quarantine.schema).parquet(rejects).count()
    rows = {name: table.select(*SCHEMAS[name].fieldNames()) for name, table in raw_tables(run.raw).items()}
    taken = store.take_in({name: base.table(name).unionByName(rows[name]) for name in RAW_KEYS}, run_ts)
    steps.append(("ingest", "done", sum(taken.values()), f"quarantined documents: {rejected}"))

    # 2. Freshness of the price feed, as of the run.
    fresh = quality.source_freshness(store.deliveries("price_rows"), run_ts).first()
    if fresh["max_loaded_at"] is None:
        steps.append(("freshness", "error", 0, "no price has ever been loaded"))
    else:
        steps.append(("freshness", fresh["status"], 1, f"age_hours={fresh['age_hours']:.1f}"))

    # 3. Fundamentals snapshot.
    store.update_history(run_ts)
    steps.append(("snapshot", "done", store.history().count(), f"{path}/history"))

    # 4. Incremental load of the month-partitioned fact.
    store.update_articles(run_ts)
    data = store.data(base)
    store.update_fact(data, run_ts)
    data.__dict__["daily_fact"] = store.fact()
    steps.append(("fact", "done", data.daily_fact.count(), f"{path}/fact"))

    # 5. Quality gate over the keyed tables, before anything downstream is published.
    data.__dict__.update({name: store.raw(name) for name in RAW_KEYS})
    gate = quality.quality_gate(gate_checks(data), quality.source_freshness(data.price_rows, run_ts))
    write_table(gate, f"{path}/quality_gate")
    results = spark.read.schema(gate.schema).parquet(f"{path}/quality_gate")
    failed = sorted(r["check_name"] for r in results.where(F.col("status") == "fail").collect())
    steps.append(("quality_gate", "fail" if failed else "pass", results.count(), ",".join(failed)))

    # 6. Marts, only when the gate passed.
    for mart in MARTS:
        if failed:
            steps.append((mart, "blocked", 0, "quality gate failed"))
            continue
        table = getattr(data, mart)
        write_table(table, f"{path}/{mart}", sort_by=["symbol", "date"])
        steps.append((mart, "done", spark.read.schema(table.schema).parquet(f"{path}/{mart}").count(), f"{path}/{mart}"))

    store.log_run(run_ts, taken)
    return spark.createDataFrame(steps, REPORT_SCHEMA)
