"""aerostat: flight-tracking analytics on Spark.

Landed polls of a live flight service (``snapshots``, ``flight_listing``),
raw detail replies (``detail_fetches``) and two reference lists
(``airports``, ``airlines``) are cleaned into a typed flights table and
analysed with DataFrame operators.  Every operator is a function that takes
DataFrames (or a ``SparkSession`` plus a folder) and returns a lazy DataFrame;
nothing collects rows to the driver.
"""

__version__ = "0.1.0"
