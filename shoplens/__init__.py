"""shoplens: Spark-native analytics for a retail shop's sales, event stream and classifiers.

The package is a set of plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``:

* ``sources``   – table, CSV, text, JSON and warehouse readers and writers.
* ``functions`` – column expressions (text cleaning, time parsing, money, arrays, JSON).
* ``operators`` – relational jobs: sales reports, KPIs, profiling, metrics, drift,
  splitting, model training and the experiment and promotion records.
* ``streaming`` – Structured Streaming jobs over folders of event files.
* ``plans``     – ready-made jobs that read the shop's tables from a folder and run one
  report each; every job takes ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
