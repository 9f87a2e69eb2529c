"""quarry: business-table analytics on Spark.

Plain functions from DataFrames to DataFrames (usable with ``df.transform``)
for cleaning, profiling, joining, aggregating and windowing tables, plus
ready-made analyses built from them: loyalty, delivery operations, meal-plan
subscriptions, product catalogues, bike trips, marketplace orders, and
distributed statistics and classification.
"""

__version__ = "0.1.0"
