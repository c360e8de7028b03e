"""flowcast: ensemble river-flow forecast processing on Spark.

The package turns landed ensemble forecasts, gauge station metadata and flow
history into daily station forecasts, optionally bias corrected, and keeps a
forecast archive. Every operator is a DataFrame-to-DataFrame function keyed by
reach or station and issue date, so one job covers any number of stations and
any span of issues.

Layout:

- ``functions``: column expressions (units, UTC days, distances, formats).
- ``sources``: table readers and file sources and sinks.
- ``operators``: station resolution, daily roll-ups, bias correction, quality.
- ``plans``: composite runs and reports built from the operators, and the
  ``(spark, tables_dir)`` jobs that read the stored tables.
- ``streaming``: incremental processing of newly landed forecasts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
