"""paddock: a Spark-native batch analytics library for a motor-racing results archive.

Dated deliveries of eight feeds are loaded into typed, partitioned Parquet tables, kept current
by key, and turned into race results, standings, rankings and lap analyses.  All work is expressed
with the DataFrame and Spark SQL APIs so Catalyst plans it and executors run it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
