"""The daily screening, stage by stage, with each stage's layer written before the next begins.

Stages: curate (quality gate, curated layer) -> flag (flagged layer) ->
score (scored layer) -> load (append to staging) -> promote (stream into the
alerts table) -> report.  Writing each layer cuts the lineage, so a lost
executor re-runs only the current stage, and a stopped run can be started
again from the top: layers are overwritten, staging skips alerts already
staged, and the promotion stream's checkpoint skips staging files already
promoted, so the alerts table ends up exactly as after one clean run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimsift.operators import alerts as alert_ops
from claimsift.operators import reports
from claimsift.operators.curate import curated_from_tables, unified_from_tables
from claimsift.operators.quality import QualityGateError, enforce_quality_gate
from claimsift.operators.rules import flag_claims
from claimsift.operators.scoring import HIGH_RISK_SCORE, score_flags
from claimsift.sources.feeds import ClaimTables
from claimsift.sources.layers import (
    read_curated,
    read_flagged,
    read_scored,
    write_curated,
    write_flagged,
    write_scored,
)
from claimsift.streaming.promote import promote_alerts, read_alerts, stage_changes

log = logging.getLogger(__name__)

STAGES = ("curate", "flag", "score", "load", "promote", "report")


@dataclass(frozen=True)
class Workspace:
    """Folders of one screening deployment: the layers, staging, alerts and the promotion checkpoint."""

    root: str

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def flagged(self) -> str:
        return f"{self.root}/flagged"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def stage(self) -> str:
        return f"{self.root}/alerts_stage"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def promote_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/promote_alerts"


def run_curate(spark: SparkSession, tables: ClaimTables, ws: Workspace, max_rate: float = 0.02) -> dict:
    """Curate the raw tables; raise before writing if the quality gate fails; overwrite the curated layer."""
    unified = unified_from_tables(spark, tables)
    rates = enforce_quality_gate(unified, max_rate)
    log.info("quality gate passed: %s", rates)
    write_curated(curated_from_tables(spark, tables, unified), ws.curated)
    return rates


def run_flag(spark: SparkSession, ws: Workspace) -> list:
    """Flag the curated layer; raise before writing if nothing is flagged; overwrite the flagged layer.

    The flags are persisted once so that the per-rule report (empty exactly
    when nothing was flagged) and the write share one computation of the rules.
    """
    flagged = flag_claims(read_curated(spark, ws.curated)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = reports.rule_summary(flagged).collect()
        if not summary:
            raise QualityGateError("no claim was flagged")
        log.info("flags per rule: %s", [r.asDict() for r in summary])
        write_flagged(flagged, ws.flagged)
    finally:
        flagged.unpersist()
    return summary


def run_score(spark: SparkSession, tables: ClaimTables, ws: Workspace, model_id: str | None = None) -> dict:
    """Score the flagged layer and overwrite the scored layer; the high-risk count is observed during the write."""
    scored = score_flags(read_flagged(spark, ws.flagged), tables.model_nodes_df(spark), model_id)
    obs = Observation("scored")
    observed = scored.observe(obs, F.count(F.lit(1)).alias("scored_rows"),
                              F.count_if(F.col("fraud_score") > F.lit(HIGH_RISK_SCORE)).alias("high_risk_rows"))
    write_scored(observed, ws.scored)
    counts = obs.get
    log.info("scored: %s", counts)
    return counts


def run_load(spark: SparkSession, ws: Workspace) -> list:
    """Append qualifying scored flags to staging (skipping staged pairs) and read back the per-rule summary."""
    alert_ops.load_alerts(spark, read_scored(spark, ws.scored), ws.stage, skip_existing=True)
    summary = reports.stage_summary(alert_ops.read_stage(spark, ws.stage)).collect()
    log.info("staging summary: %s", [r.asDict() for r in summary])
    return summary


def run_promote(spark: SparkSession, ws: Workspace) -> None:
    """Promote every staged row not yet promoted, then stop (the on-demand form of the ten-minute trigger)."""
    query = promote_alerts(stage_changes(spark, ws.stage), ws.alerts, ws.promote_checkpoint, on_demand=True)
    query.awaitTermination()


def daily_screening(spark: SparkSession, tables: ClaimTables, ws: Workspace, model_id: str | None = None,
                    stop_after: str | None = None) -> DataFrame:
    """Run the stages in order; return the per-rule report over the alerts table.

    ``stop_after`` names a stage after which the run stops early (as a crash
    would); the returned report then covers whatever was promoted so far.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; stages are {STAGES}")
    steps = [
        ("curate", lambda: run_curate(spark, tables, ws)),
        ("flag", lambda: run_flag(spark, ws)),
        ("score", lambda: run_score(spark, tables, ws, model_id)),
        ("load", lambda: run_load(spark, ws)),
        ("promote", lambda: run_promote(spark, ws)),
    ]
    for name, step in steps:
        step()
        if stop_after == name:
            break
    return reports.summary_report(read_alerts(spark, ws.alerts))


class ScreeningLayers:
    """Layers of one run, written on first use and read back from storage afterwards.

    With ``gate`` the curated layer is written only if the quality gate
    passes, as the daily screening does; without it (for analyses that
    describe the rows) the layer is written regardless.  With ``written`` the
    workspace already holds all layers, and they are only read.
    """

    def __init__(self, spark: SparkSession, tables: ClaimTables, ws: Workspace, gate: bool = True,
                 model_id: str | None = None, written: bool = False):
        self.spark, self.tables, self.ws, self.gate, self.model_id = spark, tables, ws, gate, model_id
        self._done: set[str] = {"curate", "flag", "score"} if written else set()

    def curated(self) -> DataFrame:
        if "curate" not in self._done:
            if self.gate:
                run_curate(self.spark, self.tables, self.ws)
            else:
                write_curated(curated_from_tables(self.spark, self.tables), self.ws.curated)
            self._done.add("curate")
        return read_curated(self.spark, self.ws.curated)

    def flagged(self) -> DataFrame:
        if "flag" not in self._done:
            curated = self.curated()
            write_flagged(flag_claims(curated), self.ws.flagged)
            self._done.add("flag")
        return read_flagged(self.spark, self.ws.flagged)

    def scored(self) -> DataFrame:
        if "score" not in self._done:
            flagged = self.flagged()
            write_scored(score_flags(flagged, self.tables.model_nodes_df(self.spark), self.model_id), self.ws.scored)
            self._done.add("score")
        return read_scored(self.spark, self.ws.scored)
