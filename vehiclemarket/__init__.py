"""Market-price statistics for used-vehicle sales, built on Spark DataFrames.

Raw dealer sale dumps are parsed, keyed to a vehicle type and a state, and
stored in a month-partitioned table. From the stored sales the library
computes trailing-window and monthly price summaries after grouped outlier
rejection, merges them over previously published results, and expires old
partitions.
"""

__version__ = "0.1.0"
