"""dimstar: dimensional-modelling jobs on Apache Spark.

Builds and queries star schemas with the DataFrame API: dimensions with
generated surrogate keys, transaction, snapshot, accumulating and factless
facts, slowly changing dimensions, hierarchies, conditional merges and
streams. Every operator is a lazy ``DataFrame -> DataFrame`` function; the
jobs in ``dimstar.plans`` compose them over the raw retail feeds.
"""

__version__ = "0.1.0"
