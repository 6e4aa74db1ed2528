"""tessera: batch and streaming analytics for graphs, sparse matrices and point sets on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own
Column expressions, so Catalyst plans, prunes and pushes filters down for it.
Iterative jobs save their state per round under the session's checkpoint folder and
resume from the last finished round.
"""

__version__ = "0.1.0"
