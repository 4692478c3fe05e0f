"""Load, maintain and analyse a data lake of taxi trips with PySpark."""

__version__ = "0.1.0"
