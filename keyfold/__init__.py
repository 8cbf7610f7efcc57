"""keyfold: keyed record pipelines over tables and streams on Spark.

The package turns captured message topics (Kafka-shaped rows), relational
tables and wide readings into typed records, and runs keyed running
aggregates, tumbling event-time windows, de-duplication, offset bookkeeping
and loads on them.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans it and the same code
serves batch tables and Structured Streaming inputs where the semantics allow.

Sub-packages:

* ``functions`` -- Column expressions: JSON decode/encode, Java-style text.
* ``sources``   -- topic files, Kafka, JDBC and a user-defined source.
* ``sinks``     -- text, JDBC, Kafka-shaped and user-defined sinks.
* ``operators`` -- rolling (running) aggregates, windows, de-duplication,
  offsets and data-quality checks.
* ``streaming`` -- the stateful and windowed streaming jobs.
* ``plans``     -- the named jobs, each a function of (spark, tables_dir).
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions and classes by value.

    Python code that runs in Spark tasks (``mapInPandas``, stateful stream
    functions, data sources, row sinks) is then sent with the task, so
    executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
