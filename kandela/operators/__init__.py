"""DataFrame -> DataFrame operators over per-symbol time series."""
