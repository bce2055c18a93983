"""The pipeline as a graph of lazily built stages.

``Stages`` wires the operators together from the raw tables. Each stage is built
once per ``Stages`` object and only when something asks for it, so a report that
needs the settled table plans exactly the chain below it. A stage can also be
supplied from outside (for example a table written by an earlier run), which cuts
the lineage there.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.config import DEFAULT, RunConfig
from lotlens.functions.plan import cut_lineage, scratch_path
from lotlens.operators import attribution, clean, extract, funnel, match, settle, tiers, uplift
from lotlens.sources import store
from lotlens.sources.catalog import bucketed
from lotlens.sources.tables import RawTables


# Tables laid out by lot, so that looking up a lot opens few files.
CLUSTER_KEYS = {
    "lot_bids": ["lot_id"], "attributed_bids": ["lot_id"], "settled_bids": ["lot_id"],
    "lot_price_tiers": ["lot_id"], "tiered_bids": ["lot_id"], "tiered_settled_bids": ["lot_id"],
    "lot_uplift": ["lot_id"], "catalog_lots": ["lot_key"],
}

#: Stages that later ones join and group by lot.
BUCKETED = {"attributed_bids", "settled_bids"}

#: Tables of a few rows whose order is part of the result.
REPORTS = {"channel_funnel"}


class GrainError(ValueError):
    """A table breaks the grain the next stage relies on."""


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail if ``keys`` repeat in ``df`` (one aggregate job; nothing but a flag reaches the driver)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise GrainError(f"{what} holds a {'/'.join(keys)} more than once")


class Stages:
    def __init__(self, spark: SparkSession, raw_dir: str, cfg: RunConfig = DEFAULT,
                 overrides: dict[str, DataFrame] | None = None, check_grain: bool = True,
                 writing: str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.cfg = cfg
        self.overrides = dict(overrides or {})
        self.check_grain = check_grain
        self._writing = writing

    def _cut(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Checkpoint a stage that later stages read several times.

        Later operators reference their input more than once (a per-group aggregate
        joined back, kept rows unioned with new ones). Without a cut the plan would
        repeat the whole upstream chain in every branch. The stage about to be
        written as a table (``writing``) needs none.
        """
        if name is not None and name == self._writing:
            return df
        return bucketed(df, "lot_id") if name in BUCKETED else cut_lineage(df)

    def table(self, name: str) -> DataFrame:
        """The stage written as the newest version of its table, ``tables/<name>`` under the checkpoint folder.

        Earlier versions stay readable for whoever has them open; ``store.read_latest`` finds the newest.
        """
        self._writing = name
        rows = getattr(self, name)
        # One file keeps a short report in its order.
        rows = rows.coalesce(1) if name in REPORTS else rows
        path = store.write_version(rows, scratch_path(self.spark, "tables", name), CLUSTER_KEYS.get(name))
        self.__dict__[name] = self.spark.read.parquet(path)  # later stages start from the written table
        return self.__dict__[name]

    def _given(self, name: str) -> DataFrame | None:
        return self.overrides.get(name)

    # Extraction -----------------------------------------------------------------
    @cached_property
    def raw_clicks(self) -> DataFrame:
        return self._given("raw_clicks") or extract.extract_clicks(self.raw.tracking_clicks, self.cfg)

    @cached_property
    def raw_registrations(self) -> DataFrame:
        return self._given("raw_registrations") or extract.extract_registrations(self.raw.tracking_events, self.cfg)

    @cached_property
    def raw_tracked_bids(self) -> DataFrame:
        return self._given("raw_tracked_bids") or extract.extract_tracked_bids(self.raw.tracking_events, self.cfg)

    @cached_property
    def catalog_lots(self) -> DataFrame:
        return self._given("catalog_lots") or clean.catalog_lots(
            self.raw.catalog_archive, self.raw.catalog_live, self.raw.catalog_categories, self.cfg
        )

    @cached_property
    def house_dimension(self) -> DataFrame:
        return self._given("house_dimension") or extract.load_houses(self.raw.house_list)

    @cached_property
    def raw_lot_results(self) -> DataFrame:
        # Written once: the grain check and the lot bids both read it, and the audit log behind it is large.
        return self._given("raw_lot_results") or self._cut(extract.extract_lot_results(
            self.raw.auction_sessions, self.raw.inventory_lots, self.raw.unified_categories,
            self.raw.lot_awards, self.raw.bid_audit_log, self.cfg,
        ), "raw_lot_results")

    @cached_property
    def raw_ledger_bids(self) -> DataFrame:
        return self._given("raw_ledger_bids") or extract.extract_ledger_bids(
            self.raw.auction_sessions, self.raw.inventory_lots, self.raw.entered_bids, self.cfg
        )

    # Cleaning and matching --------------------------------------------------------
    @cached_property
    def clean_bids(self) -> DataFrame:
        return self._given("clean_bids") or clean.clean_bids(
            self.raw_tracked_bids, self.catalog_lots, self.house_dimension, self.cfg.scope
        )

    @cached_property
    def lot_bids(self) -> DataFrame:
        return self._given("lot_bids") or self._cut(clean.attach_bids(self.raw_lot_results, self.clean_bids, self.cfg.scope), "lot_bids")

    @cached_property
    def reconciled(self) -> DataFrame:
        if self.check_grain and "lot_bids" not in self.overrides:
            assert_unique(self.raw_lot_results, ["lot_id"], "lot results")
        return self._cut(match.reconcile_bids(self.lot_bids, self.raw_ledger_bids, self.cfg))

    @cached_property
    def matched(self) -> DataFrame:
        return match.match_tracked(self.lot_bids, self.raw_ledger_bids, self.cfg)

    @cached_property
    def attributed_bids(self) -> DataFrame:
        return self._given("attributed_bids") or self._cut(attribution.attribute(self.reconciled, self.cfg), "attributed_bids")

    @cached_property
    def settled_bids(self) -> DataFrame:
        return self._given("settled_bids") or self._cut(settle.settle(self.attributed_bids, self.cfg), "settled_bids")

    # Reports --------------------------------------------------------------------
    @cached_property
    def lot_price_tiers(self) -> DataFrame:
        return self._given("lot_price_tiers") or tiers.lot_price_tiers(self.attributed_bids, self.cfg)

    @cached_property
    def tiered_bids(self) -> DataFrame:
        return self._given("tiered_bids") or tiers.tiered_bids(self.attributed_bids, self.lot_price_tiers)

    @cached_property
    def tiered_settled_bids(self) -> DataFrame:
        return self._given("tiered_settled_bids") or tiers.tiered_settled_bids(self.settled_bids, self.lot_price_tiers)

    @cached_property
    def lot_uplift(self) -> DataFrame:
        return self._given("lot_uplift") or uplift.lot_uplift(self.settled_bids, self.lot_price_tiers, self.cfg)

    def funnel_inputs(self) -> tuple[DataFrame, ...]:
        return self.raw_clicks, self.raw_registrations, self.attributed_bids, self.settled_bids, self.lot_uplift

    @cached_property
    def channel_funnel(self) -> DataFrame:
        return self._given("channel_funnel") or funnel.channel_funnel(*self.funnel_inputs(), self.cfg)
