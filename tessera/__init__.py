"""tessera: block-parallel matrix factorization and rating analytics on Spark.

The library learns low-rank user and item factors from sparse ``(user, item,
rating)`` data by stratified distributed stochastic gradient descent (DSGD),
and offers the table operators around it: cleaning and parsing of raw rating
files, id indexing, blocking into strata, scoring, model versioning, dense
matrix import and export, profiling, approximate statistics and streaming
maintenance of the rating tables.

Every operator takes and returns Spark DataFrames; nothing passes whole
through the driver.
"""

__version__ = "0.1.0"
