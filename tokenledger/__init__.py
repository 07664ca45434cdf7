"""tokenledger: distributed analytics for language-model gateway request logs.

Every operator is a lazy DataFrame transformation built from Spark's own
expressions, so a log stays partitioned from the Parquet scan to the saved
table. See README.md for the module map.
"""

__version__ = "0.1.0"
