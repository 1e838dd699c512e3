"""hostlens: search-click and link-graph analytics on Spark.

Two families of jobs, both built from DataFrame operators:

* the click report, which turns raw ``query TAB url`` click lines into the
  most-clicked search query of every web host, and
* link analysis, which turns raw ``src TAB dst`` edge-list lines into
  adjacency, degree profiles and PageRank in several documented variants.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame -> DataFrame building blocks), ``plans``
(end-to-end jobs over a folder of tables) and ``streaming`` (Structured
Streaming versions of the incremental jobs).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    The few pandas task functions (``mapInPandas`` and streaming state
    handlers) then run on executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except ValueError:
        pass


_ship_by_value()
