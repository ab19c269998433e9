"""fleetlens: fleet-telemetry analytics on Spark.

Readings from a truck fleet are folded into trip state, route baselines,
labelled training history and a current status row per truck; driving styles
are clustered and delays predicted with MLlib; GPS tracks, routes, weather and
traffic incidents are joined with grid-cell equi-joins instead of nested loops.

Every operator is a ``DataFrame -> DataFrame`` function that never creates a
session, so the same code serves batch jobs and Structured Streaming
micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
