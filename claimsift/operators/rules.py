"""The three screening rules and the merged flag set.

* Duplicate claims: the same provider, patient, amount and service start
  date billed more than once (every member of the group is flagged).
* Abnormal amounts: more than three standard deviations from the mean of the
  claim type, in either direction.
* High-frequency providers: more than 50 claims in a fixed 30-day window
  flags all of the provider's claims; a rolling 30-day reading is offered as
  an opt-in variant.

Aggregate-then-join is used throughout instead of window functions over raw
claims: grouping runs with map-side partial aggregation, so a hot key (one
provider with a tenth of all lines, one claim delivered many times) is
collapsed before the shuffle.  Each single-rule operator joins back with a
semi join; the merged flag set scans the wide curated rows once, drops those
that no rule can flag, and left-joins the rest to all three narrow results.
Adaptive execution can split those joins when a key is skewed.  The explicit
broadcasts are bounded: the per-claim-type statistics (two rows) and the
bits that tell which keys may be flagged (``KEY_BITS``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.functions.dates import fixed_window_start
from claimsift.operators.curate import CURATED_CLAIMS_SQL

DUPLICATE_CLAIM = "DUPLICATE_CLAIM"
ABNORMAL_AMOUNT = "ABNORMAL_AMOUNT"
HIGH_FREQ_PROVIDER = "HIGH_FREQ_PROVIDER"

DUPLICATE_KEYS = ["provider", "beneid", "inscclaimamtreimbursed", "claimstartdt"]
AMOUNT = "inscclaimamtreimbursed"

# One fixed description per rule, stored with every flag.
FLAG_DESCRIPTIONS = {
    DUPLICATE_CLAIM: "Same provider, patient, amount and service start date billed more than once",
    ABNORMAL_AMOUNT: "Amount more than three standard deviations from the mean of its claim type",
    HIGH_FREQ_PROVIDER: "Provider billed more than 50 claims within one fixed 30-day window",
}
DUPLICATE_RISK = 0.7
HIGH_FREQ_RISK = 0.8

RULE_COLUMNS = ["claimid", "provider", "beneid", "claim_type", "claimstartdt", AMOUNT, "flag_type", "risk_score"]


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- Duplicate claims ---------------------------------------------------------------------------

def duplicate_groups(curated: DataFrame) -> DataFrame:
    """Groups of claims sharing provider, patient, amount and start date, counted by non-NULL claim id (> 1)."""
    return (curated.where(_all_present(DUPLICATE_KEYS))
            .groupBy(*DUPLICATE_KEYS)
            .agg(F.count("claimid").alias("occurrence_count"))
            .where(F.col("occurrence_count") > 1))


def duplicate_rows(curated: DataFrame) -> DataFrame:
    """Every curated line of a duplicate group, the first submission included."""
    groups = duplicate_groups(curated).select(*DUPLICATE_KEYS)
    return curated.join(groups, DUPLICATE_KEYS, "left_semi")


# --- Abnormal amounts ---------------------------------------------------------------------------

def amount_stats(curated: DataFrame, by: str = "claim_type") -> DataFrame:
    """Per claim type: rows, mean amount and its sample standard deviation, over all history.

    NaN amounts count as rows but stay out of the mean and deviation, which they would turn into NaN.
    """
    amount = F.when(~F.isnan(AMOUNT), F.col(AMOUNT))
    return curated.groupBy(by).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg(amount).alias("mean_amt"),
        F.stddev_samp(amount).alias("std_amt"),
    )


def z_score() -> Column:
    """|amount - mean| / deviation; NULL for a NaN amount, which Spark would rank above every number."""
    z = F.abs(F.try_divide(F.col(AMOUNT) - F.col("mean_amt"), F.col("std_amt"))).cast("double")
    return F.when(~F.isnan(z), z)


def z_scored(curated: DataFrame, by: str = "claim_type") -> DataFrame:
    """Curated rows with ``z_score`` = |amount - mean| / deviation of their type (NULL where deviation is 0 or NULL)."""
    stats = amount_stats(curated, by).select(by, "mean_amt", "std_amt")
    return curated.join(F.broadcast(stats), by, "left").withColumn("z_score", z_score())


def abnormal_rows(curated: DataFrame, z: float = 3.0, by: str = "claim_type") -> DataFrame:
    """Rows whose amount lies more than ``z`` deviations from their type's mean, with ``z_score``."""
    return z_scored(curated, by).where(F.col("z_score") > F.lit(float(z))).drop("mean_amt", "std_amt")


def abnormal_risk(z_col: str | Column = "z_score") -> Column:
    """Risk of an abnormal amount: z / 10 rounded half up to two places, not capped."""
    c = F.col(z_col) if isinstance(z_col, str) else z_col
    return F.round(c / F.lit(10.0), 2).cast("double")


# --- High-frequency providers -------------------------------------------------------------------

def provider_windows(curated: DataFrame, days: int = 30, threshold: int = 50, approx_rsd: float | None = None) -> DataFrame:
    """Busy fixed windows: per provider and window, claims (non-NULL ids), patients and mean amount.

    Windows are ``days`` long and start on day numbers divisible by ``days``.
    With ``approx_rsd`` the patient count is a HyperLogLog++ estimate with that
    relative standard deviation, which needs no exact distinct state.
    """
    patients = (F.approx_count_distinct("beneid", approx_rsd) if approx_rsd is not None
                else F.countDistinct("beneid"))
    return (curated.where(F.col("provider").isNotNull() & F.col("claimstartdt").isNotNull())
            .groupBy("provider", fixed_window_start("claimstartdt", days).alias("window_start"))
            .agg(F.count("claimid").alias("claims_in_window"),
                 patients.cast("long").alias("unique_patients"),
                 F.avg(AMOUNT).alias("avg_claim_amt"))
            .where(F.col("claims_in_window") > F.lit(threshold))
            .select("provider", "window_start",
                    F.date_add("window_start", days).alias("window_end"),
                    "claims_in_window", "unique_patients", "avg_claim_amt"))


def window_counts(curated: DataFrame, days: int = 30) -> DataFrame:
    """Per provider and fixed window, the count of non-NULL claim ids (all windows, busy or not)."""
    return (curated.where(F.col("provider").isNotNull() & F.col("claimstartdt").isNotNull())
            .groupBy("provider", fixed_window_start("claimstartdt", days).alias("window_start"))
            .agg(F.count("claimid").alias("claims_in_window")))


def busy_providers(curated: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    """Providers with at least one busy fixed window."""
    return (window_counts(curated, days).where(F.col("claims_in_window") > F.lit(threshold))
            .select("provider").distinct())


def high_frequency_rows(curated: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    """All curated lines, at any date, of providers with a busy fixed window (each line once)."""
    return curated.join(busy_providers(curated, days, threshold), "provider", "left_semi")


def rolling_counts(curated: DataFrame, days: int = 30) -> DataFrame:
    """Per provider and service day, claims (non-NULL ids) in the ``days`` days ending that day.

    Lines are first counted per provider and day, so the window runs over at
    most one row per provider-day, however many lines a busy provider sends.
    """
    daily = (curated.where(F.col("provider").isNotNull() & F.col("claimstartdt").isNotNull())
             .groupBy("provider", "claimstartdt")
             .agg(F.count("claimid").alias("n")))
    w = (Window.partitionBy("provider").orderBy(F.unix_date("claimstartdt"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("provider", "claimstartdt", F.sum("n").over(w).alias("rolling_count"))


def rolling_busy_providers(curated: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    """Providers whose claims in some ``days`` consecutive days exceed ``threshold``, with their peak count."""
    return (rolling_counts(curated, days).groupBy("provider")
            .agg(F.max("rolling_count").cast("long").alias("max_rolling_count"))
            .where(F.col("max_rolling_count") > F.lit(threshold)))


def rolling_high_frequency_rows(curated: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    """All curated lines of providers busy under the rolling reading."""
    return curated.join(rolling_busy_providers(curated, days, threshold).select("provider"), "provider", "left_semi")


def rolling_only_busy_providers(curated: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    """Providers busy under the rolling reading but under no fixed window, with both peak counts."""
    fixed = (window_counts(curated, days).groupBy("provider")
             .agg(F.max("claims_in_window").cast("long").alias("max_window_count")))
    return (rolling_busy_providers(curated, days, threshold)
            .join(fixed, "provider", "inner")
            .where(F.col("max_window_count") <= F.lit(threshold))
            .select("provider", "max_rolling_count", "max_window_count"))


# --- Lines that some rule may flag ---------------------------------------------------------------

KEY_BITS = 1 << 25  # bits for the hashes of keys, 64 to a row


def _key_place(keys: list[str]) -> tuple[Column, Column]:
    """The row, and the bit in it, that stand for a line's ``keys``.

    The place is never NULL; saying so keeps Spark from adding a filter, which would make it compute ``wanted`` twice.
    """
    place = F.coalesce(F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS)), F.lit(0).cast("long"))
    return F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")


def with_possible_match(rows: DataFrame, wanted: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Add ``column``: false only if the row's ``keys`` are surely not among ``wanted``.

    The wanted keys' hashes are broadcast as bits, whose number is fixed, so rows can be ruled out before they are shuffled.
    """
    word, bit = _key_place(keys)
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    return (rows.withColumn("_row_word", word).join(F.broadcast(bits), F.col("_row_word") == F.col("_word"), "left")
            .withColumn(column, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_row_word", "_word", "_bits"))


# --- Flag records -------------------------------------------------------------------------------

def annotate(rows: DataFrame, flag_type: str, risk: Column | float) -> DataFrame:
    risk_col = risk if isinstance(risk, Column) else F.lit(float(risk))
    return rows.withColumns({
        "flag_type": F.lit(flag_type),
        "flag_description": F.lit(FLAG_DESCRIPTIONS[flag_type]),
        "risk_score": risk_col.cast("double"),
    })


def one_per_claim(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Collapse lines sharing a claim id (repeated deliveries) to one flag row."""
    return rows.dropDuplicates(["claimid"]).select(*RULE_COLUMNS, *(extra or []))


def flag_duplicates(curated: DataFrame) -> DataFrame:
    return one_per_claim(annotate(duplicate_rows(curated), DUPLICATE_CLAIM, DUPLICATE_RISK))


def flag_abnormal_amounts(curated: DataFrame, z: float = 3.0) -> DataFrame:
    rows = abnormal_rows(curated, z)
    return one_per_claim(annotate(rows, ABNORMAL_AMOUNT, abnormal_risk()), ["z_score"])


def flag_high_frequency(curated: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    return one_per_claim(annotate(high_frequency_rows(curated, days, threshold), HIGH_FREQ_PROVIDER, HIGH_FREQ_RISK))


def flag_high_frequency_rolling(curated: DataFrame, days: int = 30, threshold: int = 50) -> DataFrame:
    return one_per_claim(annotate(rolling_high_frequency_rows(curated, days, threshold),
                                  HIGH_FREQ_PROVIDER, HIGH_FREQ_RISK))


def flag_claims(curated: DataFrame, z: float = 3.0, days: int = 30, threshold: int = 50,
                rolling: bool = False, counted: DataFrame | None = None) -> DataFrame:
    """All three rules, one row per (claim id, rule), with the flag record's 21 columns.

    ``counted`` may give the same claim lines before patients and labels are joined; groups,
    statistics and busy providers are then counted over it, without repeating those joins.

    With ``rolling`` the high-frequency rule uses any ``days`` consecutive
    days instead of fixed windows.

    The wide curated rows are scanned once: those that some rule may flag are
    left-joined to the duplicate-group keys, the per-type statistics (two
    rows, broadcast) and the busy providers, each of which is computed by a
    narrow aggregation and holds at most one row per join key, so no line is
    repeated.  The other rows are dropped before anything is shuffled.  Each
    line then yields up to three flags, and one deduplication on
    (claimid, flag_type) collapses repeated deliveries of a claim.
    """
    counted = curated if counted is None else counted
    groups = duplicate_groups(counted).select(*DUPLICATE_KEYS, F.lit(True).alias("_duplicate"))
    stats = amount_stats(counted).select("claim_type", "mean_amt", "std_amt")
    busy_set = (rolling_busy_providers(counted, days, threshold).select("provider") if rolling
                else busy_providers(counted, days, threshold))
    busy = busy_set.withColumn("_busy", F.lit(True))
    zval = z_score()
    rated = curated.join(F.broadcast(stats), "claim_type", "left")
    rated = with_possible_match(rated, groups, DUPLICATE_KEYS, "_maybe_duplicate")
    rated = with_possible_match(rated, busy, ["provider"], "_maybe_busy")
    joined = (rated.where(F.col("_maybe_duplicate") | F.col("_maybe_busy") | (zval > F.lit(float(z))))
              .join(groups, DUPLICATE_KEYS, "left")
              .join(busy, "provider", "left"))

    def flag(condition: Column, flag_type: str, risk: Column) -> Column:
        return F.when(condition, F.struct(F.lit(flag_type).alias("flag_type"),
                                          risk.cast("double").alias("risk_score")))

    flags = F.array(
        flag(F.col("_duplicate"), DUPLICATE_CLAIM, F.lit(DUPLICATE_RISK)),
        flag(zval > F.lit(float(z)), ABNORMAL_AMOUNT, abnormal_risk(zval)),
        flag(F.col("_busy"), HIGH_FREQ_PROVIDER, F.lit(HIGH_FREQ_RISK)),
    )
    claim_cols = [f.name for f in schemas.FLAGGED_CLAIMS.fields
                  if f.name not in ("flag_type", "flag_description", "risk_score", "flagged_at")]
    exploded = (joined.select(*claim_cols, F.explode(flags).alias("f"))
                .where(F.col("f").isNotNull())
                .select(*claim_cols, "f.flag_type", "f.risk_score"))
    # Descriptions follow from the rule, so they are added only once the rows have been shuffled.
    descriptions = F.create_map(*[F.lit(x) for pair in FLAG_DESCRIPTIONS.items() for x in pair])
    flagged = exploded.dropDuplicates(["claimid", "flag_type"]).withColumns({
        "flag_description": descriptions[F.col("flag_type")], "flagged_at": F.current_timestamp()})
    return flagged.select([F.col(f.name).cast(f.dataType) for f in schemas.FLAGGED_CLAIMS.fields])


# --- Expected-result SQL (DuckDB) over the raw tables, used to test the operators above. ---


_KEYS_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in DUPLICATE_KEYS)

DUPLICATE_GROUPS_SQL = f"""
SELECT provider, beneid, inscclaimamtreimbursed, claimstartdt, COUNT(claimid) AS occurrence_count
FROM ({CURATED_CLAIMS_SQL}) c
WHERE {_KEYS_PRESENT}
GROUP BY provider, beneid, inscclaimamtreimbursed, claimstartdt
HAVING COUNT(claimid) > 1
"""

FLAG_DUPLICATES_SQL = f"""
WITH c AS ({CURATED_CLAIMS_SQL}), g AS ({DUPLICATE_GROUPS_SQL})
SELECT DISTINCT ON (c.claimid) c.claimid, c.provider, c.beneid, c.claim_type, c.claimstartdt,
       c.inscclaimamtreimbursed, 'DUPLICATE_CLAIM' AS flag_type, CAST(0.7 AS DOUBLE) AS risk_score
FROM c SEMI JOIN g USING (provider, beneid, inscclaimamtreimbursed, claimstartdt)
"""

AMOUNT_STATS_SQL = f"""
SELECT claim_type, COUNT(*) AS claim_count, AVG(inscclaimamtreimbursed) AS mean_amt,
       STDDEV_SAMP(inscclaimamtreimbursed) AS std_amt
FROM ({CURATED_CLAIMS_SQL}) c
GROUP BY claim_type
"""

FLAG_ABNORMAL_AMOUNTS_SQL = f"""
WITH c AS ({CURATED_CLAIMS_SQL}), s AS ({AMOUNT_STATS_SQL}),
z AS (SELECT c.*, abs(c.inscclaimamtreimbursed - s.mean_amt) / NULLIF(s.std_amt, 0) AS z_score
      FROM c LEFT JOIN s USING (claim_type))
SELECT DISTINCT ON (claimid) claimid, provider, beneid, claim_type, claimstartdt, inscclaimamtreimbursed,
       'ABNORMAL_AMOUNT' AS flag_type, ROUND(z_score / 10, 2) AS risk_score, z_score
FROM z WHERE z_score > 3
"""

_WINDOW_START = "(claimstartdt - CAST((((claimstartdt - DATE '1970-01-01') % 30) + 30) % 30 AS INTEGER))"

PROVIDER_WINDOWS_SQL = f"""
SELECT provider, {_WINDOW_START} AS window_start, {_WINDOW_START} + 30 AS window_end,
       COUNT(claimid) AS claims_in_window, COUNT(DISTINCT beneid) AS unique_patients,
       AVG(inscclaimamtreimbursed) AS avg_claim_amt
FROM ({CURATED_CLAIMS_SQL}) c
WHERE provider IS NOT NULL AND claimstartdt IS NOT NULL
GROUP BY provider, {_WINDOW_START}
HAVING COUNT(claimid) > 50
"""

FLAG_HIGH_FREQUENCY_SQL = f"""
WITH c AS ({CURATED_CLAIMS_SQL}), w AS ({PROVIDER_WINDOWS_SQL})
SELECT DISTINCT ON (c.claimid) c.claimid, c.provider, c.beneid, c.claim_type, c.claimstartdt,
       c.inscclaimamtreimbursed, 'HIGH_FREQ_PROVIDER' AS flag_type, CAST(0.8 AS DOUBLE) AS risk_score
FROM c WHERE c.provider IN (SELECT provider FROM w)
"""

ROLLING_BUSY_PROVIDERS_SQL = f"""
WITH daily AS (
  SELECT provider, claimstartdt, COUNT(claimid) AS n FROM ({CURATED_CLAIMS_SQL}) c
  WHERE provider IS NOT NULL AND claimstartdt IS NOT NULL GROUP BY provider, claimstartdt),
r AS (SELECT provider, SUM(n) OVER (PARTITION BY provider ORDER BY (claimstartdt - DATE '1970-01-01')
                                    RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_count FROM daily)
SELECT provider, CAST(MAX(rolling_count) AS BIGINT) AS max_rolling_count FROM r GROUP BY provider
HAVING MAX(rolling_count) > 50
"""

FLAG_HIGH_FREQUENCY_ROLLING_SQL = f"""
WITH c AS ({CURATED_CLAIMS_SQL}), b AS ({ROLLING_BUSY_PROVIDERS_SQL})
SELECT DISTINCT ON (c.claimid) c.claimid, c.provider, c.beneid, c.claim_type, c.claimstartdt,
       c.inscclaimamtreimbursed, 'HIGH_FREQ_PROVIDER' AS flag_type, CAST(0.8 AS DOUBLE) AS risk_score
FROM c WHERE c.provider IN (SELECT provider FROM b)
"""

ROLLING_ONLY_BUSY_PROVIDERS_SQL = f"""
WITH b AS ({ROLLING_BUSY_PROVIDERS_SQL}),
f AS (SELECT provider, CAST(MAX(n) AS BIGINT) AS max_window_count FROM (
        SELECT provider, {_WINDOW_START} AS ws, COUNT(claimid) AS n FROM ({CURATED_CLAIMS_SQL}) c
        WHERE provider IS NOT NULL AND claimstartdt IS NOT NULL GROUP BY provider, {_WINDOW_START}) x
      GROUP BY provider)
SELECT b.provider, b.max_rolling_count, f.max_window_count FROM b JOIN f USING (provider)
WHERE f.max_window_count <= 50
"""

# Flag rows of all three rules, one per (claimid, flag_type); the run-time column flagged_at is left out.
FLAGGED_ROWS_SQL = f"""
WITH c AS ({CURATED_CLAIMS_SQL}),
g AS ({DUPLICATE_GROUPS_SQL}),
s AS ({AMOUNT_STATS_SQL}),
w AS ({PROVIDER_WINDOWS_SQL}),
z AS (SELECT c.*, abs(c.inscclaimamtreimbursed - s.mean_amt) / NULLIF(s.std_amt, 0) AS z_score
      FROM c LEFT JOIN s USING (claim_type)),
u AS (
  SELECT c.*, 'DUPLICATE_CLAIM' AS flag_type, CAST(0.7 AS DOUBLE) AS risk_score
  FROM c SEMI JOIN g USING (provider, beneid, inscclaimamtreimbursed, claimstartdt)
  UNION ALL
  SELECT * EXCLUDE (z_score), 'ABNORMAL_AMOUNT', ROUND(z_score / 10, 2) FROM z WHERE z_score > 3
  UNION ALL
  SELECT c.*, 'HIGH_FREQ_PROVIDER', CAST(0.8 AS DOUBLE) FROM c WHERE c.provider IN (SELECT provider FROM w))
SELECT DISTINCT ON (claimid, flag_type)
       claimid, beneid, provider, claim_type, claimstartdt, claimenddt, inscclaimamtreimbursed, deductibleamtpaid,
       attendingphysician, operatingphysician, patient_age, chronic_condition_count, claim_duration_days, los_days,
       is_fraud, flag_type, risk_score, claim_year, claim_month
FROM u
"""
