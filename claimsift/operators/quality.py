"""Data-quality measures and gates.

The rates are measured in one aggregation pass.  Curation's left joins keep
every claim line exactly once, so the rates of the unified claims equal those
of the curated claims; the gate therefore scans only the three columns it
needs, before the joins run, and blocks the curated write on failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_RATE = 0.02
CHECKS = ("null_claim_id_pct", "null_provider_pct", "negative_amount_pct")


class QualityGateError(RuntimeError):
    """Raised when claims must not be written: no rows, a failed rate check, or nothing flagged/selected."""


def quality_rates(claims: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """One row: ``total_rows`` and the fractions of NULL claim id, NULL provider and negative amount.

    With ``fail_when_empty`` evaluating it with no rows raises rather than
    dividing by zero; otherwise the rates are NULL.
    """
    counts = claims.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("claimid").isNull()).alias("null_claim_id"),
        F.count_if(F.col("provider").isNull()).alias("null_provider"),
        F.count_if(F.col("inscclaimamtreimbursed") < 0).alias("negative_amount"),
    )
    total = F.col("total_rows")

    def rate(n: str) -> F.Column:
        value = F.try_divide(F.col(n), total).cast("double")
        if fail_when_empty:
            value = F.when(total == 0, F.raise_error(F.lit("quality check: there are no claim rows"))) \
                     .otherwise(value)
        return value

    return counts.select(
        "total_rows",
        rate("null_claim_id").alias("null_claim_id_pct"),
        rate("null_provider").alias("null_provider_pct"),
        rate("negative_amount").alias("negative_amount_pct"),
    )


def quality_checks(rates: DataFrame, max_rate: float = DEFAULT_MAX_RATE, raise_on_failure: bool = True) -> DataFrame:
    """One row per check with its rate, the limit and whether it passed (exactly the limit passes).

    With ``raise_on_failure`` the evaluation fails, naming the failing checks,
    when any check fails; bad rows are never removed.
    """
    limit = F.lit(float(max_rate))
    failing = F.concat_ws(", ", *[F.when(F.col(c) > limit, F.lit(c)) for c in CHECKS])
    stacked = rates.select(
        failing.alias("failing"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("check"), F.col(c).alias("rate")) for c in CHECKS
        ])).alias("c"),
    )
    passed = F.col("c.rate") <= limit
    if raise_on_failure:
        passed = F.when(F.col("failing") != F.lit(""),
                        F.raise_error(F.concat(F.lit("quality gate failed: "), F.col("failing")))).otherwise(passed)
    return stacked.select(
        F.col("c.check").alias("check"),
        F.col("c.rate").alias("rate"),
        limit.alias("max_rate"),
        passed.cast("boolean").alias("passed"),
    )


def enforce_quality_gate(claims: DataFrame, max_rate: float = DEFAULT_MAX_RATE) -> dict[str, float]:
    """Measure the rates and raise :class:`QualityGateError` naming any failed check.

    Returns the rates so the caller can report them.  Only the single row of
    rates reaches the driver.
    """
    row = quality_rates(claims, fail_when_empty=False).collect()[0]
    if row["total_rows"] == 0:
        raise QualityGateError("quality gate failed: there are no claim rows")
    rates = {c: row[c] for c in CHECKS}
    failed = {c: r for c, r in rates.items() if r > max_rate}
    if failed:
        raise QualityGateError(f"quality gate failed: {', '.join(f'{c}={r:.4f}' for c, r in failed.items())}")
    return {"total_rows": row["total_rows"], **rates}
