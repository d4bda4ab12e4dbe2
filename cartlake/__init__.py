"""E-commerce event processing on Spark: Kafka topic, raw data lake, warehouse, aggregate states and metrics."""

__version__ = "0.1.0"
