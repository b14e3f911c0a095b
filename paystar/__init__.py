"""paystar: card-payment analytics on Spark.

Loads card payments, merchants, cardholders, cards and products into a star
schema, corrects and audits them, and computes business reports and KPI
tables as Spark DataFrames. Every operator is a plain function from
DataFrames to a DataFrame built on Spark's own functions, so Catalyst plans
and optimizes it and the work runs on the executors.
"""

__version__ = "0.1.0"
