"""Battery-voltage regression: features, boosted trees, metrics, explanation, scoring.

Statistics are fitted on train rows only, with distributed aggregations; only
the fitted numbers and small category lists reach the driver.
"""
