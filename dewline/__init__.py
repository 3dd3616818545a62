"""Field-sensor telemetry and irrigation control on Apache Spark.

Sensors publish JSON messages. A collector ingests them into a sensor registry and a measurement
log; dashboards, watering rules, health checks and models read those two tables.
"""

__version__ = "0.1.0"
