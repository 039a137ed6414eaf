"""Revenue, retention and customer-value analytics for an online shop, on Apache Spark."""

__version__ = "0.2.0"
