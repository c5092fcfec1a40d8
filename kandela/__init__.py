"""kandela: market time-series analytics on Spark DataFrames.

Daily and intraday price bars for many symbols are cleaned, turned into technical
indicator and market-context features, labelled, split in time order, fed to
classifier ensembles, and served as quotes, rankings and portfolio valuations.
Every step is a DataFrame transformation over all symbols at once.
"""

__version__ = "0.1.0"
