"""Structured Streaming jobs: minute bars from the trade feed, live quotes, portfolio values.

The three streams are separate queries chained through folders, each with its own
checkpoint: minute bars -> latest quotes -> portfolio valuations.
"""
