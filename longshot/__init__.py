"""Football fixtures, betting odds and upsets on Apache Spark."""

__version__ = "0.1.0"
