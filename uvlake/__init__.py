"""uvlake: UV sensor telemetry on Spark.

The package turns sensor messages, device requests, stored readings, hourly
history and job logs into validated tables, windowed aggregates, risk grades,
forecasts and alerts. Every transform is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so the same code serves batch and streaming.

Layout:

- ``functions``: column expressions (payload parsing, number rules, time
  parsing, calibration, risk bands, URL parameters).
- ``operators``: DataFrame transforms built from those expressions.
- ``sources``: declared schemas, table readers and writers.
- ``streaming``: Structured Streaming jobs and the state functions they use.
- ``plans``: named jobs over a folder of tables, one per published query.
"""

__version__ = "0.1.0"
