"""claimsift: health-insurance claim screening on Spark.

The package turns raw claim feeds, patient records and provider fraud labels
into curated claims, applies three screening rules (duplicate claims, abnormal
amounts, unusually busy providers), scores the flagged claims with a
boosted-tree model, stages the alerts and promotes them incrementally into an
alerts table that a per-rule report summarises.

Everything is expressed with DataFrames, Spark SQL functions, MLlib and
Structured Streaming so that Catalyst plans the work and it scales with the
cluster.
"""

__version__ = "0.1.0"
