"""Physical plans: pruning and pushdown reach the scan, and batch jobs run no Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators import curate, rules
from claimsift.plans.screening import ScreeningLayers, Workspace
from claimsift.sources.feeds import ClaimTables
from claimsift.sources.layers import read_scored, write_scored


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unused_feed_columns_are_not_read(spark, sf0001):
    text = plan_text(curate.curated_from_tables(spark, ClaimTables(sf0001)))
    assert "ClmDiagnosisCodes" not in text
    assert "Gender" not in text


def test_filters_reach_the_scan(spark, sf0001):
    unified = curate.unified_from_tables(spark, ClaimTables(sf0001))
    text = plan_text(unified.where(F.col("provider") == "PRV10000000").select("claimid"))
    assert "PushedFilters: [IsNotNull(Provider), EqualTo(Provider,PRV10000000)]" in text


def test_rules_run_without_python(spark, sf0001):
    flagged = rules.flag_claims(curate.curated_from_tables(spark, ClaimTables(sf0001)))
    text = plan_text(flagged)
    assert "Python" not in text and "ArrowEval" not in text
    assert "BroadcastExchange" in text


def test_shuffle_joins_give_the_same_flags_under_heavy_skew(spark):
    """Made-up claims: one provider holds a third of all lines and one key holds 300 copies."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CURATED_CLAIMS.fields)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(6000):
        copy = i < 300
        row = dict.fromkeys(schemas.CURATED_CLAIMS.fieldNames())
        row.update(claimid=f"C{i}", provider="COPY" if copy else ("HOT" if i % 3 == 0 else f"P{i % 200}"),
                   beneid="B1" if copy else f"B{i % 300}", claim_type="OUTPATIENT",
                   claimstartdt=base + dt.timedelta(days=0 if copy else i % 400),
                   inscclaimamtreimbursed=100.0 if copy else float(i % 97) * 10)
        rows.append(tuple(row[n] for n in schemas.CURATED_CLAIMS.fieldNames()))
    df = spark.createDataFrame(rows, ddl).repartition(4)

    def flag_keys():
        return sorted(map(tuple, rules.flag_claims(df).select("claimid", "flag_type").collect()))

    broadcast_keys = flag_keys()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert "SortMergeJoin" in plan_text(rules.flag_claims(df))
        assert flag_keys() == broadcast_keys
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(broadcast_keys) > 2000


def test_lines_that_no_rule_can_flag_are_dropped_before_the_joins(spark):
    """Made-up keys: among 20,000 lines, those with one of 50 wanted keys stay and nearly all others are ruled out."""
    lines = spark.range(20000).select(F.concat(F.lit("P"), "id").alias("provider"), F.when(F.col("id") > 0, F.col("id") / 4).otherwise(-0.0).alias(rules.AMOUNT))
    wanted = lines.where("provider like 'P%00' and provider < 'P3'").select("provider", (F.col(rules.AMOUNT) + 0.0).alias(rules.AMOUNT))
    wanted = wanted.unionByName(spark.createDataFrame([("P0", 0.0)], wanted.schema))
    keys = ["provider", rules.AMOUNT]
    kept = rules.with_possible_match(lines, wanted, keys, "possible").where("possible")
    assert kept.columns == [*keys, "possible"]
    assert kept.join(wanted, keys, "left_semi").count() == wanted.count() > 50
    assert kept.count() < wanted.count() + 20


def test_layers_are_written_in_a_dense_format(spark, sf0001, scratch):
    curated = ScreeningLayers(spark, ClaimTables(sf0001), Workspace(f"{scratch}/layers"), gate=False).curated()
    assert curated.inputFiles() and all(".zstd." in f for f in curated.inputFiles())


def test_scored_layer_is_written_without_a_shuffle(spark, sf0001, scratch):
    ws = Workspace(f"{scratch}/layers")
    flagged = ScreeningLayers(spark, ClaimTables(sf0001), ws, gate=False).flagged()
    shuffles = lambda: spark.sparkContext._jsc.sc().newShuffleId()  # numbers are given in turn
    before = shuffles()
    write_scored(flagged.withColumns({"fraud_score": F.lit(0.5), "scored_at": F.current_timestamp()}), ws.scored)
    assert shuffles() == before + 1
    assert read_scored(spark, ws.scored).count() == flagged.count() > 0
