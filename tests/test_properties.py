"""Properties of the rules on generated claims (made-up rows, with NULLs and repeated lines)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators import rules
from claimsift.operators.curate import CURATED_CLAIMS_SQL
from claimsift.plans import jobs
from tests.conftest import duck_over

CURATED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CURATED_CLAIMS.fields)
BASE = dt.date(2024, 1, 1)

line = st.tuples(
    st.one_of(st.none(), st.sampled_from([f"C{i}" for i in range(40)])),
    st.one_of(st.none(), st.sampled_from(["P1", "P2", "P3"])),
    st.sampled_from(["B1", "B2", None]),
    st.sampled_from(["INPATIENT", "OUTPATIENT"]),
    st.one_of(st.none(), st.integers(0, 70).map(lambda d: BASE + dt.timedelta(days=d))),
    st.sampled_from([10.0, 10.0, 20.0, 5000.0, -3.0, 0.0]),
)


def frame(spark, lines, partitions):
    rows = []
    for cid, provider, bene, ctype, start, amount in lines:
        row = dict.fromkeys(schemas.CURATED_CLAIMS.fieldNames())
        row.update(claimid=cid, provider=provider, beneid=bene, claim_type=ctype, claimstartdt=start,
                   inscclaimamtreimbursed=amount)
        rows.append(tuple(row[n] for n in schemas.CURATED_CLAIMS.fieldNames()))
    return spark.createDataFrame(rows, CURATED_DDL).repartition(partitions)


def keys(df):
    return sorted(((r["claimid"] or ""), r["flag_type"]) for r in df.select("claimid", "flag_type").collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=120), st.integers(1, 5))
def test_flags_are_unique_and_ignore_partitioning(spark, lines, partitions):
    with_threshold = dict(threshold=3)
    a = rules.flag_claims(frame(spark, lines, partitions), **with_threshold)
    b = rules.flag_claims(frame(spark, list(reversed(lines)), 1), **with_threshold)
    ka = keys(a)
    assert len(ka) == len(set(ka))
    assert ka == keys(b)
    fixed = {r["claimid"] for r in rules.flag_high_frequency(frame(spark, lines, 2), threshold=3).collect()}
    rolling = {r["claimid"] for r in rules.flag_high_frequency_rolling(frame(spark, lines, 2), threshold=3).collect()}
    assert fixed <= rolling


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=80))
def test_merged_flags_equal_the_single_rules(spark, lines):
    df = frame(spark, lines, 3)
    merged = rules.flag_claims(df, threshold=3)
    single = (rules.flag_duplicates(df).select("claimid", "flag_type")
              .unionByName(rules.flag_abnormal_amounts(df).select("claimid", "flag_type"))
              .unionByName(rules.flag_high_frequency(df, threshold=3).select("claimid", "flag_type")))
    assert keys(merged) == keys(single)


def test_flag_keys_on_odd_tables_match_duckdb_sql(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck_over(odd)
    flagged = jobs.flag_claims(spark, odd)
    for rule_sql, rule in [(rules.FLAG_DUPLICATES_SQL, rules.DUPLICATE_CLAIM),
                           (rules.FLAG_HIGH_FREQUENCY_SQL, rules.HIGH_FREQ_PROVIDER),
                           (rules.FLAG_ABNORMAL_AMOUNTS_SQL, rules.ABNORMAL_AMOUNT)]:
        expected = sorted(r[0] for r in con.sql(f"SELECT claimid FROM ({rule_sql}) x WHERE claimid IS NOT NULL")
                          .fetchall())
        got = sorted(r[0] for r in flagged.where((F.col("flag_type") == rule) & F.col("claimid").isNotNull())
                     .select("claimid").collect())
        assert got == expected
    total = con.sql(f"SELECT COUNT(*) FROM ({CURATED_CLAIMS_SQL}) c").fetchall()[0][0]
    assert jobs.curate_claims(spark, odd).count() == total
