"""tidewater: Spark-native preparation and modelling of long-format water-quality results.

The library turns raw result exports (one row per reported measurement) into clean
per-sample tables, attaches a region to every monitoring site from stored lookup
responses and region boundaries, splits and imputes the samples, and trains and
compares regression models for pH with Spark MLlib.

Everything is a DataFrame-to-DataFrame function so Catalyst sees one plan per job:

- ``tidewater.sources``   reading and writing tables, CSV exports and reports
- ``tidewater.functions`` Column helpers (value parsing, JSON responses, geometry)
- ``tidewater.operators`` reusable operators (cleaning, pivot, audits, geo joins,
  splitting, imputation, scaling, profiling, metrics)
- ``tidewater.models``    MLlib regressors, cross-validation and reports
- ``tidewater.plans``     end-to-end jobs and the method presets
- ``tidewater.streaming`` Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
