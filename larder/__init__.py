"""larder: early warning for school-meal supply shortfalls, built on Spark.

The library cleans raw meal and contract feeds, loads them into stored
tables, expands meals into ingredient demand, fits demand models, tracks
cumulative monthly supply against demand per school and food category,
grades shortage risk and produces the reports built on those results.
Every operator is a function of DataFrames, so it runs unchanged on a
laptop session or a large cluster.
"""

__version__ = "0.1.0"
