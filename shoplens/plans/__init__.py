"""Ready-made jobs: each reads the shop's tables from a folder and returns one result.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` and reads
``<base_dir>/<table>.parquet``.  Modules: ``sales`` (retail reports), ``warehouse`` (loaded
transactions, KPIs, dashboard, exports), ``events`` (raw event feed), ``text`` (raw CSV
lines), ``monitoring`` (prediction quality), ``profiling`` (training-table profile, splits,
scaling), ``drift``, ``requests`` (scoring requests), ``models`` (training, scoring,
retraining) and ``experiments`` (runs, versions, promotions).
"""
