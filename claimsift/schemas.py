"""Declared schemas of the raw feeds and of every layer the screening writes.

Raw feeds arrive with mixed-case names; jobs match names ignoring case and
surrounding spaces and then apply these types.  Layer schemas fix the column
order and types that downstream jobs and the staging/alerts tables rely on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, DT, I, L, TS, F = StringType(), DoubleType(), DateType(), IntegerType(), LongType(), TimestampType(), FloatType()

# The eleven chronic-condition indicators of a patient record (1 = present, 2 = absent).
CHRONIC_CONDITIONS = [
    "chroniccond_alzheimer",
    "chroniccond_heartfailure",
    "chroniccond_kidneydisease",
    "chroniccond_cancer",
    "chroniccond_obstrpulmonary",
    "chroniccond_depression",
    "chroniccond_diabetes",
    "chroniccond_ischemicheart",
    "chroniccond_osteoporosis",
    "chroniccond_rheumatoidarthritis",
    "chroniccond_stroke",
]

OUTPATIENT_FEED = _schema(
    ("claimid", S), ("beneid", S), ("provider", S),
    ("clmfromdt", S), ("clmthrudt", S),
    ("attendingphysician", S), ("operatingphysician", S), ("clm_pass_bhnd_code_1", S),
    ("insuranceclaimamtreimbursed", D), ("deductibleamtpaid", D),
    ("clmdiagnosiscodes", S), ("receivedat", TS),
)

INPATIENT_FEED = _schema(
    ("claimid", S), ("beneid", S), ("provider", S),
    ("clmfromdt", S), ("clmthrudt", S), ("clmadmitdt", S), ("clmdischargedt", S),
    ("attendingphysician", S), ("operatingphysician", S), ("clm_pass_bhnd_code_1", S),
    ("inpatientclaimamrtreimbursed", D), ("deductibleamtpaid", D),
    ("clmdiagnosiscodes", S), ("receivedat", TS),
)

BENEFICIARIES = _schema(
    ("beneid", S), ("dob", S), ("dod", S), ("gender", I), ("state", I), ("county", I),
    *[(c, I) for c in CHRONIC_CONDITIONS],
)

PROVIDER_LABELS = _schema(("provider", S), ("potentialfraud", S))

LABEL_DECISIONS = _schema(("provider", S), ("decidedat", TS), ("potentialfraud", S))

PROVIDERS = _schema(("provider", S), ("state", I), ("specialty", S), ("ownerid", S), ("payeeaccount", S))

CLAIM_PROCEDURES = _schema(("claimid", S), ("procedurecodes", ArrayType(S)))

PROCEDURES = _schema(("procedure", S), ("minutes", I), ("fee", D), ("includedin", S))

MODEL_NODES = _schema(
    ("model_id", S), ("trained_at", TS), ("tree_id", L), ("node_id", L), ("feature", S),
    ("threshold", D), ("left_node", L), ("right_node", L), ("leaf_value", D), ("base_margin", D),
)

UNIFIED_CLAIMS = _schema(
    ("claimid", S), ("beneid", S), ("provider", S), ("claim_type", S),
    ("claimstartdt", DT), ("claimenddt", DT), ("clmadmitdt", DT), ("clmdischargedt", DT),
    ("attendingphysician", S), ("operatingphysician", S), ("clm_pass_bhnd_code_1", S),
    ("inscclaimamtreimbursed", D), ("deductibleamtpaid", D), ("receivedat", TS),
)

CURATED_CLAIMS = _schema(
    ("claimid", S), ("beneid", S), ("provider", S), ("claim_type", S),
    ("claimstartdt", DT), ("claimenddt", DT), ("clmadmitdt", DT), ("clmdischargedt", DT),
    ("inscclaimamtreimbursed", D), ("deductibleamtpaid", D),
    ("attendingphysician", S), ("operatingphysician", S), ("clm_pass_bhnd_code_1", S),
    ("patient_age", I), ("chronic_condition_count", I), ("is_deceased", I),
    ("claim_duration_days", I), ("los_days", I), ("is_fraud", I),
    ("claim_year", I), ("claim_month", I), ("receivedat", TS),
)

# Claim columns every flag, score, staged alert and promoted alert carries.
ALERT_CLAIM_FIELDS = [
    ("claimid", S), ("beneid", S), ("provider", S), ("claim_type", S),
    ("claimstartdt", DT), ("claimenddt", DT),
    ("inscclaimamtreimbursed", D), ("deductibleamtpaid", D),
    ("attendingphysician", S), ("operatingphysician", S),
    ("patient_age", I), ("chronic_condition_count", I),
    ("claim_duration_days", I), ("los_days", I), ("is_fraud", I),
]

FLAGGED_CLAIMS = _schema(
    *ALERT_CLAIM_FIELDS,
    ("flag_type", S), ("flag_description", S), ("risk_score", D), ("flagged_at", TS),
    ("claim_year", I), ("claim_month", I),
)

SCORED_CLAIMS = _schema(*[(f.name, f.dataType) for f in FLAGGED_CLAIMS.fields], ("fraud_score", F), ("scored_at", TS))

SELECTED_ALERTS = _schema(
    *ALERT_CLAIM_FIELDS,
    ("flag_type", S), ("flag_description", S), ("risk_score", D), ("fraud_score", D),
    ("flagged_at", TS), ("scored_at", TS),
)

STAGED_ALERTS = _schema(*[(f.name, f.dataType) for f in SELECTED_ALERTS.fields], ("loaded_at", TS))

PROMOTED_ALERTS = _schema(*[(f.name, f.dataType) for f in SELECTED_ALERTS.fields], ("processed_at", TS))

# The six model inputs, in the order the scoring model expects them.
MODEL_FEATURES = [
    "inscclaimamtreimbursed",
    "deductibleamtpaid",
    "claim_duration_days",
    "los_days",
    "patient_age",
    "chronic_condition_count",
]
