"""viewcube: viewership analytics for film and television on Spark.

The package turns stored ranking charts, API responses and web pages into
clean tables; predicts views with a context-aware factor model and a
calibrated tree ensemble; allocates views across seasons, periods, countries
and platforms; and checks the results with reconciliation and data-quality
reports. Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
