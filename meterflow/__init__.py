"""meterflow: Spark DataFrame operators and jobs for smart-meter readings.

The library lands raw meter files (bronze), validates, deduplicates and enriches
them (silver), rolls them up per site and hour with forecasting features (gold),
aggregates live streams with event-time watermarks, and trains and scores a
consumption forecast with Spark ML.

Operators in :mod:`meterflow.operators`, :mod:`meterflow.functions` and
:mod:`meterflow.streaming` take and return DataFrames and run no action.
Reading and writing tables lives in :mod:`meterflow.sources`; complete jobs,
which write tables and return their result, live in :mod:`meterflow.plans`.
"""

__version__ = "0.1.0"
