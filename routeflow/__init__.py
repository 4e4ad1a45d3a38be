"""routeflow: fleet telemetry ingestion and network rerouting on Apache Spark.

Two families of jobs live here:

* Telemetry: position reports arrive as Kafka-shaped records. They are parsed,
  kept as a keyed table of each driver's latest report, or relayed to a
  sharded log (``routeflow.functions.telemetry``, ``routeflow.operators.fleet``,
  ``routeflow.streaming``).
* Routing: link health scores become a directed graph; the jobs compute the
  best route between every router pair and, for each unhealthy link, an
  alternate route that avoids it (``routeflow.operators.topology``,
  ``routeflow.operators.paths``, ``routeflow.operators.reroute``).

Every operator takes and returns DataFrames; nothing is collected to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
