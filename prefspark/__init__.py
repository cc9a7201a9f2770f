"""prefspark: election results from ranked ballots and pairwise counts, on Spark DataFrames."""

__version__ = "0.1.0"
