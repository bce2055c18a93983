"""The attribution job: every stage from raw tables to the analytics tables, resumable.

Stages run in dependency order. Each stage writes its whole table as a new
version (see ``lotlens.sources.store``) and then records itself in the run
manifest. A restarted run reads the manifest, skips the stages already recorded
for the same configuration and input files, and continues from the first one
missing, reading earlier results from their written tables. Later stages always
start from written tables, so no plan reaches back through the whole chain.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.config import DEFAULT, RunConfig
from lotlens.plans.stages import CLUSTER_KEYS, Stages, assert_unique
from lotlens.session import configure
from lotlens.sources import store
from lotlens.sources.tables import SCHEMAS, table_path

# Stage order; the uplift table is built before the funnel that reads it.
STAGE_ORDER = (
    "raw_clicks", "raw_registrations", "raw_tracked_bids", "catalog_lots", "house_dimension",
    "raw_lot_results", "raw_ledger_bids", "clean_bids", "lot_bids", "attributed_bids", "settled_bids",
    "lot_price_tiers", "tiered_bids", "tiered_settled_bids", "lot_uplift", "channel_funnel",
)
MANIFEST_SCHEMA = "stage string, fingerprint string, path string, row_count bigint"


def fingerprint(spark: SparkSession, raw_dir: str, cfg: RunConfig) -> str:
    """Identifies a run's inputs: every file of the raw tables, its size and time, and every configuration value."""
    inputs = [store.files(spark, table_path(spark, raw_dir, name)) for name in SCHEMAS]
    text = json.dumps({"raw": inputs, "cfg": asdict(cfg)}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def completed_stages(spark: SparkSession, out_dir: str, fp: str) -> dict[str, tuple[str, int]]:
    manifest = f"{out_dir.rstrip('/')}/_manifest"
    if not store.exists(spark, manifest):
        return {}
    # Each record is a folder of its own.
    records = spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
    rows = records.json(manifest).where(F.col("fingerprint") == fp).collect()
    done: dict[str, tuple[str, int]] = {}
    for r in rows:
        done[r["stage"]] = (r["path"], r["row_count"])
    return done


def _record(spark: SparkSession, out_dir: str, stage: str, fp: str, path: str, rows: int) -> None:
    record = spark.createDataFrame([(stage, fp, path, rows)], MANIFEST_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/_manifest/{stage}-{store.new_version_name()}")


def run_attribution(spark: SparkSession, raw_dir: str, out_dir: str, cfg: RunConfig = DEFAULT,
                    stop_after: str | None = None) -> DataFrame:
    """Run (or resume) every stage for one house; return (table_name, row_count) per table.

    ``stop_after`` ends the run after the named stage, as a planned stop.
    Fails if the lot results hold a lot twice.
    """
    configure(spark)
    fp = fingerprint(spark, raw_dir, cfg)
    done = completed_stages(spark, out_dir, fp)
    written = {name: spark.read.parquet(path) for name, (path, _) in done.items()}
    counts = {name: rows for name, (_, rows) in done.items()}
    for stage in STAGE_ORDER:
        if stage in done:
            continue
        stages = Stages(spark, raw_dir, cfg, overrides=written, check_grain=False, writing=stage)
        df = getattr(stages, stage)
        path = store.write_version(df, f"{out_dir.rstrip('/')}/{stage}", CLUSTER_KEYS.get(stage))
        table = spark.read.parquet(path)
        if stage == "raw_lot_results":
            assert_unique(table, ["lot_id"], "lot results")
        counts[stage] = table.count()
        written[stage] = table
        _record(spark, out_dir, stage, fp, path, counts[stage])
        if stage == stop_after:
            break
    return spark.createDataFrame([(name, counts[name]) for name in STAGE_ORDER if name in counts], "table_name string, row_count bigint")
