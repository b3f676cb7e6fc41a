"""Replaying the daily screening over arrival dates: when would each alert first have been raised?

Running the whole screening once per arrival day would repeat the full job
hundreds of times.  Instead, each rule's day-by-day outcome is derived from
cumulative per-day aggregates, which Spark computes in a few passes:

* The quality gate of day D depends only on the counts of lines received by
  D, so a small calendar table (one row per day, bounded by the span of
  arrival dates, not by the data) carries each day's gate outcome and, for
  every day, the next day whose gate passes.
* Duplicate and high-frequency conditions only ever turn on as lines
  arrive: a claim's group reaches two lines, a provider's window passes 50.
  The day they turn on is found from per-day counts with a running sum, so
  no task ever orders the lines of a hot group or provider.  A claim's
  first alert day is then the first passing day on or after both its own
  arrival and that day.
* Abnormal amounts are not monotone: the per-type mean and deviation move
  every day.  Their cumulative values per day come from per-day sums.  A
  claim can only alert on a day its z-score exceeds 5.05 (risk above 0.5),
  so claims whose amount never crosses the loosest threshold still ahead of
  their arrival (a suffix minimum/maximum over the calendar) are excluded
  exactly; the remaining candidates look for their first crossing in an
  array of their type's daily thresholds.

Lines of one claim id may differ, and the screening may keep any of them, so
the rules are applied to each distinct content, and the claim's earliest alert
counts.  Fraud scores do not change with the day: a line's features come from
itself and from patients and labels read in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.dates import fixed_window_start, utc_day
from claimsift.operators.alerts import MIN_FRAUD_SCORE, MIN_RISK_SCORE
from claimsift.operators.quality import DEFAULT_MAX_RATE
from claimsift.operators.rules import (
    ABNORMAL_AMOUNT,
    AMOUNT,
    DUPLICATE_CLAIM,
    DUPLICATE_KEYS,
    HIGH_FREQ_PROVIDER,
    abnormal_risk,
)

# Loosest z-score an abnormal-amount alert can have: its risk, round(z / 10, 2), must exceed 0.5,
# so z must be at least 5.05; the prefilter uses 5.0 to stay clear of rounding at the boundary.
CANDIDATE_Z = 5.0


def gate_calendar(unified: DataFrame, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """One row per day from the first to the last arrival day: the gate outcome and the next passing day."""
    lines = unified.withColumn("day", utc_day("receivedat"))
    daily = lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("claimid").isNull()).alias("null_claim_id"),
        F.count_if(F.col("provider").isNull()).alias("null_provider"),
        F.count_if(F.col(AMOUNT) < 0).alias("negative_amount"),
    )
    bounds = lines.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    filled = calendar.join(daily, "day", "left").na.fill(0, ["n", "null_claim_id", "null_provider",
                                                            "negative_amount"])
    cum = {c: F.sum(c).over(upto) for c in ["n", "null_claim_id", "null_provider", "negative_amount"]}
    limit = F.lit(float(max_rate))
    ok = ((cum["n"] > 0)
          & (F.try_divide(cum["null_claim_id"], cum["n"]) <= limit)
          & (F.try_divide(cum["null_provider"], cum["n"]) <= limit)
          & (F.try_divide(cum["negative_amount"], cum["n"]) <= limit))
    with_ok = filled.select("day", ok.alias("gate_ok"))
    return with_ok.withColumn("next_ok_day", F.min(F.when(F.col("gate_ok"), F.col("day"))).over(after))


def duplicate_days(unified: DataFrame) -> DataFrame:
    """Per duplicate key: the arrival day its count of claim-id lines first exceeds one."""
    keyed = unified.where(F.col("claimid").isNotNull())
    for k in DUPLICATE_KEYS:
        keyed = keyed.where(F.col(k).isNotNull())
    daily = keyed.groupBy(*DUPLICATE_KEYS, utc_day("receivedat").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy(*DUPLICATE_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("cum", F.sum("n").over(running))
            .where(F.col("cum") > 1)
            .groupBy(*DUPLICATE_KEYS).agg(F.min("day").alias("rule_day")))


def busy_days(unified: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    """Per provider: the arrival day one of its fixed windows first holds more than ``threshold`` claims."""
    lines = unified.where(F.col("provider").isNotNull() & F.col("claimstartdt").isNotNull()
                          & F.col("claimid").isNotNull())
    daily = (lines.groupBy("provider", fixed_window_start("claimstartdt", days).alias("window_start"),
                           utc_day("receivedat").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    running = (Window.partitionBy("provider", "window_start").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, 0))
    return (daily.withColumn("cum", F.sum("n").over(running))
            .where(F.col("cum") > threshold)
            .groupBy("provider").agg(F.min("day").alias("rule_day")))


def amount_calendar(lines: DataFrame) -> DataFrame:
    """Per claim type and calendar day: cumulative count, mean and sample deviation of amounts received by then.

    Sums are taken around each type's overall mean, which keeps the variance
    from sums numerically stable.  The grid is one row per type and day: the
    types come from the feeds (two) and the days from the arrival span.
    NaN amounts stay out, as in the rule itself.
    """
    dated = lines.withColumns({"day": utc_day("receivedat"), AMOUNT: F.when(~F.isnan(AMOUNT), F.col(AMOUNT))})
    per_type = dated.groupBy("claim_type").agg(F.avg(AMOUNT).alias("centre"), F.min("day").alias("lo"),
                                               F.max("day").alias("hi"))
    all_types = Window.partitionBy()
    spans = per_type.select("claim_type", "centre", F.min("lo").over(all_types).alias("first"),
                            F.max("hi").over(all_types).alias("last"))
    grid = spans.select("claim_type", "centre", F.explode(F.sequence("first", "last")).alias("day"))
    shifted = (dated.join(F.broadcast(per_type.select("claim_type", "centre")), "claim_type")
               .withColumn("x", F.col(AMOUNT) - F.col("centre")))
    daily = shifted.groupBy("claim_type", "day").agg(
        F.count("x").alias("n"), F.sum("x").alias("s1"), F.sum(F.col("x") * F.col("x")).alias("s2"))
    filled = grid.join(daily, ["claim_type", "day"], "left").na.fill(0, ["n", "s1", "s2"])
    upto = Window.partitionBy("claim_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n, s1, s2 = (F.sum(c).over(upto) for c in ("n", "s1", "s2"))
    var = F.try_divide(s2 - s1 * s1 / n, n - 1)
    return filled.select(
        "claim_type", "day",
        (F.col("centre") + F.try_divide(s1, n)).alias("mean_amt"),
        F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std_amt"),
    )


def claim_contents(curated: DataFrame) -> DataFrame:
    """The distinct contents of each claim id's lines (provider present) and the day each first arrived."""
    keep = ["provider", "beneid", "claim_type", "claimstartdt", AMOUNT, "deductibleamtpaid",
            "claim_duration_days", "los_days", "patient_age", "chronic_condition_count"]
    return (curated.where(F.col("claimid").isNotNull() & F.col("provider").isNotNull())
            .groupBy("claimid", *keep).agg(F.min(utc_day("receivedat")).alias("first_day")))


def first_alert_days(curated: DataFrame, score, z: float = 3.0, days: int = 30, threshold: int = 50,
                     duplicate_risk: float = 0.7, high_freq_risk: float = 0.8,
                     min_fraud: float = MIN_FRAUD_SCORE, min_risk: float = MIN_RISK_SCORE,
                     max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """Per (claimid, flag_type) selected on some replayed day: the first such day and the fraud score.

    ``curated`` holds the curated rows of all lines (with ``receivedat``);
    ``score`` maps a DataFrame of claim rows to the same rows with
    ``fraud_score`` added.
    """
    calendar = gate_calendar(curated, max_rate)
    claims = score(claim_contents(curated)).where(F.col("fraud_score") > F.lit(min_fraud))
    next_ok = calendar.select(F.col("day").alias("start"), "next_ok_day")

    monotone = []
    if duplicate_risk > min_risk:
        dup = claims.join(duplicate_days(curated), DUPLICATE_KEYS, "inner")
        monotone.append(dup.select("claimid", F.lit(DUPLICATE_CLAIM).alias("flag_type"),
                                   F.greatest("first_day", "rule_day").alias("start"), "fraud_score"))
    if high_freq_risk > min_risk:
        busy = claims.join(busy_days(curated, days, threshold), "provider", "inner")
        monotone.append(busy.select("claimid", F.lit(HIGH_FREQ_PROVIDER).alias("flag_type"),
                                    F.greatest("first_day", "rule_day").alias("start"), "fraud_score"))

    # Abnormal amounts: only claims whose amount crosses the loosest threshold on some day at or after
    # their arrival look for the first day on which the rule holds.
    stats = amount_calendar(curated)
    ahead = Window.partitionBy("claim_type").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    positive = F.col("std_amt") > 0
    bounds = stats.select(
        "claim_type", F.col("day").alias("first_day"),
        F.min(F.when(positive, F.col("mean_amt") + F.lit(CANDIDATE_Z) * F.col("std_amt"))).over(ahead).alias("hi"),
        F.max(F.when(positive, F.col("mean_amt") - F.lit(CANDIDATE_Z) * F.col("std_amt"))).over(ahead).alias("lo"))
    # Both broadcasts hold one entry per claim type and calendar day.
    history = (stats.join(calendar.where("gate_ok").select("day"), "day").where(positive).groupBy("claim_type")
               .agg(F.sort_array(F.collect_list(F.struct("day", "mean_amt", "std_amt"))).alias("history")))

    def alerts_on(day: Column) -> Column:
        zval = F.abs((F.col(AMOUNT) - day["mean_amt"]) / day["std_amt"])
        return (day["day"] >= F.col("first_day")) & (zval > F.lit(z)) & (abnormal_risk(zval) > F.lit(min_risk))

    abnormal = (claims.join(F.broadcast(bounds), ["claim_type", "first_day"])
                .where(~F.isnan(AMOUNT) & ((F.col(AMOUNT) > F.col("hi")) | (F.col(AMOUNT) < F.col("lo"))))
                .join(F.broadcast(history), "claim_type")
                .select("claimid", F.lit(ABNORMAL_AMOUNT).alias("flag_type"),
                        F.get(F.filter("history", alerts_on), F.lit(0))["day"].alias("first_alert_day"),
                        F.col("fraud_score").alias("first_fraud_score"))
                .where(F.col("first_alert_day").isNotNull()))

    out = abnormal
    for part in monotone:
        dated = (part.join(next_ok, "start", "inner").where(F.col("next_ok_day").isNotNull())
                 .select("claimid", "flag_type", F.col("next_ok_day").alias("first_alert_day"),
                         F.col("fraud_score").alias("first_fraud_score")))
        out = out.unionByName(dated)
    first = out.groupBy("claimid", "flag_type").agg(F.min(F.struct("first_alert_day", "first_fraud_score")).alias("first"))
    return first.select("claimid", "flag_type", "first.first_alert_day",
                        F.col("first.first_fraud_score").cast("float").alias("first_fraud_score"))
