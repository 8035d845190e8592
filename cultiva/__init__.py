"""Spark-native analytics for batch production process data.

The library loads sensor readings and the time intervals of batches and
their phases, assigns readings to phases with range joins that scale, sums
up every sensor per batch and aligns redundant sensors in time to show how
far they disagree.  Every operator is a function from DataFrames to a
DataFrame built on Spark's own expressions, so Catalyst plans the work.
"""

__version__ = "0.1.0"
