"""shelfwise: a retail data-warehouse engine on Spark.

It reads raw sales, catalog, customer and stock feeds, cleans and
deduplicates them with an account of every removed row, loads a star schema
(full, incremental or streaming) and builds analytical marts on top of it.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole chain and only row counts and high-water marks reach the driver.
"""

__all__ = ["feeds", "session"]
