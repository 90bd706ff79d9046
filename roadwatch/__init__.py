"""Road-checkpoint traffic analytics on Spark.

Batch reports and jobs over vehicle passages recorded at road checkpoints
(monitors): checkpoint flow and camera health, speeding rankings, the busiest
roads of each area, hour-stratified vehicle samples, vehicle tracks and route
conversion; plus Structured Streaming jobs over the live passage feed.

Every operator is a function from DataFrames to a DataFrame, built from
built-in Spark SQL expressions so that Catalyst can push filters into the
scan, prune columns and plan partial aggregation.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
