"""DataFrame -> DataFrame operators of the screening: curation, quality, rules, scoring, alerts, reports."""
