"""tidewater: sentiment, ratings and keyed-record jobs on Spark DataFrames,
MLlib and Structured Streaming."""

__version__ = "0.1.0"
