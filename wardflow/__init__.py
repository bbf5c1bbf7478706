"""wardflow: clinical REST API responses to reporting tables on Spark.

Stages: land paged API responses, load them into bronze with schema drift
rescued, flatten into typed change feeds, keep a type-2 history per resource,
and rebuild reporting (gold) tables and analytics from current versions.
"""

__version__ = "0.1.0"
