"""stationcast: next-day precipitation classes from delivered daily station observations, on Spark.

Packages: `sources` (readers and the run workspace), `functions` (strict text parsing as column
expressions), `operators` (cleaning, versions, lagged panel, split, labels, metrics, quality
reports), `ml` (forecaster pipelines, node tables, grid search), `plans` (ready-to-run jobs) and
`streaming` (Structured Streaming ingest and the bucketed station-day table).
"""

__version__ = "0.1.0"
