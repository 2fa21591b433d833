"""Day-ahead electricity price forecasting for many bidding zones on Apache Spark."""

__version__ = "0.1.0"
