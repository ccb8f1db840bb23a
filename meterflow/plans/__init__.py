"""Jobs: compositions of operators that read tables, write tables and return results.

Each public function of the ``batch``, ``reports``, ``live``, ``forecasting``
and ``incremental`` modules takes a session and the folder holding the input
tables (``site_reference``, ``meter_readings``, ``late_readings``,
``live_readings``, one Parquet table each) and returns a DataFrame.
"""
