"""Streamed abnormal-amount flags equal those of the batch rule, whatever the order and size of deliveries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimsift.operators import curate, rules
from claimsift.plans import jobs
from claimsift.sources.feeds import ClaimTables
from claimsift.streaming import amounts, ingest
from tests.builders import in_line, out_line
from tests.test_streaming import deliver


def made_up_lines(seed):
    rng = random.Random(seed)
    lines = [("out", out_line(f"C{i}", "B1", "P1", "2024-02-01", rng.gauss(100, 10))) for i in range(150)]
    lines += [("out", out_line(f"X{i}", "B1", "P1", "2024-02-01", 100.0 + 30 * i)) for i in range(1, 9)]
    lines += [("out", out_line(None, "B1", "P1", "2024-02-01", 300.0)), ("out", out_line("N", "B1", "P1", "2024-02-01", float("nan"))),
              ("out", out_line("C1", "B1", "P1", "2024-02-01", 100.0)), ("out", out_line("X8", "B1", "P1", "2024-02-01", 340.0))]
    lines += [("in", in_line(f"S{i}", "B1", "P1", "2024-02-01", 5.0)) for i in range(4)]  # no deviation, so no flag
    rng.shuffle(lines)
    return lines


def flags(rows):
    return sorted((r["claimid"], r["claim_type"], r["inscclaimamtreimbursed"], r["risk_score"], round(r["z_score"], 9)) for r in rows.collect())


def take_in(spark, feeds, root, **options):
    amounts.track_abnormal_amounts(ingest.arriving_claims(spark, ClaimTables(feeds), **options), root).awaitTermination()


@pytest.mark.parametrize("seed,deliveries,per_batch", [(1, 1, None), (2, 5, 1), (3, 3, None)])
def test_flags_do_not_depend_on_arrival(spark, scratch, seed, deliveries, per_batch):
    feeds, root, lines = f"{scratch}/feeds", f"{scratch}/amounts", made_up_lines(seed)
    for k in range(deliveries):
        part = lines[k::deliveries]
        deliver(spark, feeds, [x for kind, x in part if kind == "out"], [x for kind, x in part if kind == "in"])
        if not per_batch:  # every delivery is taken in by a restarted query
            take_in(spark, feeds, root)
    take_in(spark, feeds, root, max_files_per_trigger=per_batch)
    batch = rules.flag_abnormal_amounts(curate.unified_from_tables(spark, ClaimTables(feeds))).where(F.col("claimid").isNotNull())
    assert flags(amounts.read_abnormal_amounts(spark, root)) == flags(batch) != []


def test_flags_are_withdrawn_and_added_to_earlier_claims(spark, scratch):
    feeds, root = f"{scratch}/feeds", f"{scratch}/amounts"
    usual = lambda name, amount, n: [out_line(f"{name}{i}", "B1", "P1", "2024-02-01", amount + i % 2) for i in range(n)]
    standing = lambda: {r["claimid"] for r in amounts.read_abnormal_amounts(spark, root).collect()}
    deliver(spark, feeds, usual("A", 100.0, 50) + [out_line("HIGH", "B1", "P1", "2024-02-01", 130.0)])
    take_in(spark, feeds, root)
    assert standing() == {"HIGH"}
    deliver(spark, feeds, usual("B", 130.0, 50))  # the amount is no longer rare
    take_in(spark, feeds, root)
    assert standing() == set()
    deliver(spark, feeds, usual("C", 130.0, 3000))  # now the first claims are the rare ones
    take_in(spark, feeds, root)
    assert standing() == {f"A{i}" for i in range(50)}
    changes = {(r["batch"], r["claimid"], r["change"]) for r in amounts.read_flag_changes(spark, root).collect()}
    assert changes == {(0, "HIGH", "ADDED"), (1, "HIGH", "WITHDRAWN"), *((2, f"A{i}", "ADDED") for i in range(50))}


def test_streamed_amount_flags_on_test_tables(spark, sf001):
    batch = jobs.flag_abnormal_amounts(spark, sf001).where(F.col("claimid").isNotNull())
    assert flags(jobs.stream_abnormal_amounts(spark, sf001)) == flags(batch)
