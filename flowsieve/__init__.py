"""Anti-money-laundering analytics on payment networks, built on Apache Spark."""

__version__ = "0.1.0"
