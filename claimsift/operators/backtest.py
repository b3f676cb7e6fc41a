"""Would models retrained each half-year, knowing only the labels of their day, have found fraud that came out later?

Provider labels are decisions with a date.  A model for a half-year learns from the claim lines received before it, under the
labels as they stood on its first day, and scores the lines of providers about whom nothing had been decided by then.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.config import new_run_dir
from claimsift.functions.labels import fraud_flag
from claimsift.operators.evaluation import auc_by_group
from claimsift.operators.scoring import fill_features
from claimsift.operators.training import LABEL, SPLIT_SEED, fit_fraud_model, score_with_model, stored
from claimsift.sources.storage import saved

log = logging.getLogger(__name__)

TREES, DEPTH = 40, 7  # a forest grows all its trees together, in one pass over the lines for each level


def half_years(first: float, last: float) -> list[dt.datetime]:
    """The starts (UTC) of all half-years from the one that holds ``first`` to that of ``last``, in seconds since 1970."""
    start, end = (dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in (first, last))
    starts = (dt.datetime(year, month, 1, tzinfo=dt.timezone.utc) for year in range(start.year, end.year + 1) for month in (1, 7))
    following = lambda s: dt.datetime(s.year + s.month // 7, 8 - s.month, 1, tzinfo=dt.timezone.utc)
    return [s for s in starts if following(s) > start and s <= end]


def _seconds(moment: dt.datetime) -> Column:
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def labels_known(decisions: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Per provider the latest decision, of those made before the given time, as ``is_fraud``, and its first decision's time."""
    if before:
        decisions = decisions.where(F.col("decidedat") < _seconds(before))
    latest = F.max(F.struct("decidedat", fraud_flag("potentialfraud").alias(LABEL)))
    return decisions.groupBy("provider").agg(latest[LABEL].alias(LABEL), F.min("decidedat").alias("first_decided"))


def training_rows(lines: DataFrame, decisions: DataFrame, start: dt.datetime) -> DataFrame:
    """Lines received before ``start``, with the label that their provider had by then."""
    return lines.where(F.col("receivedat") < _seconds(start)).join(labels_known(decisions, start).select("provider", LABEL), "provider")


def backtest(curated: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every line of a half-year whose provider's first decision came later, scored by that half-year's model.

    Returns ``(period_start, claimid, provider, is_fraud, fraud_score, training_lines)``; ``is_fraud`` is the provider's latest
    decision of all.  Half-years whose training lines lack either label give no rows.
    """
    lines = fill_features(curated.drop(LABEL))
    first, last = lines.agg(F.min("receivedat").cast("double"), F.max("receivedat").cast("double")).first()
    found = labels_known(decisions)
    scored = []
    for start in half_years(first, last) if first is not None else []:
        known = training_rows(lines, decisions, start)
        size = {r[LABEL]: r["count"] for r in known.groupBy(LABEL).count().collect()}
        log.info("half-year from %s: %s training lines of fraudulent providers, %s of others", start.date(), size.get(1, 0), size.get(0, 0))
        if len(size) < 2:
            continue
        model = stored(fit_fraud_model(known, classifier=RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SPLIT_SEED)),
                       f"{new_run_dir(curated.sparkSession, 'backtest-model')}/model")
        end = dt.datetime(start.year + start.month // 7, 8 - start.month, 1, tzinfo=dt.timezone.utc)
        later = found.where(F.col("first_decided") >= _seconds(start)).drop("first_decided")
        received = lines.where((F.col("receivedat") >= _seconds(start)) & (F.col("receivedat") < _seconds(end)))
        rows = score_with_model(model, received.join(later, "provider"))
        scored.append(rows.select(F.lit(start.date()).alias("period_start"), "claimid", "provider", LABEL, F.col("fraud_score").cast("double"),
                                  F.lit(sum(size.values())).cast("long").alias("training_lines")))
    if not scored:
        return curated.sparkSession.createDataFrame([], f"period_start date, claimid string, provider string, {LABEL} int, fraud_score double, training_lines long")
    # One write for each half-year's model, which is then no longer needed.
    whole = saved(scored[0], "backtest")
    for rows in scored[1:]:
        whole = whole.unionByName(saved(rows, "backtest"))
    return whole


def backtest_report(scored: DataFrame) -> DataFrame:
    """Per half-year: training lines, scored lines, those of fraudulent providers and the area under the ROC curve."""
    trained = scored.groupBy("period_start").agg(F.max("training_lines").alias("training_lines"))
    return trained.join(auc_by_group(scored, "period_start"), "period_start").orderBy("period_start")
