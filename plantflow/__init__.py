"""plantflow: production-efficiency (OEE) analytics on Spark.

The package turns raw plant exports (sensor lots, machine stops, the part
standards sheet and the operators' injection-moulding log) into a typed,
joined detail table and Overall Equipment Effectiveness reports.  Every step
is a DataFrame transformation built from native Spark expressions.
"""

from plantflow.config import PlantConfig, DEFAULT_CONFIG

__all__ = ["PlantConfig", "DEFAULT_CONFIG"]
