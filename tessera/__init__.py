"""tessera: event, sensor, log, graph, linkage and vector analytics as Spark DataFrame jobs.

The package is split by role:

* ``sources``   -- typed readers for the input tables and the file sinks;
* ``functions`` -- column expressions (parsing, binning, rounding, string similarity);
* ``operators`` -- DataFrame -> DataFrame building blocks (range join, similarity joins,
  per-series models, PageRank step, neighbour search);
* ``plans``     -- end-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``;
* ``streaming`` -- Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_code_by_value() -> None:
    """Pickle this package's functions by value, so Python UDFs run on executors that do
    not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
