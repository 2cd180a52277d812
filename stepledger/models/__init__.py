"""Fitted models and searches over all players: ratings, forecasts, rivals and linked accounts.

Functions that run in Python workers are nested in their callers so that they are pickled by value.
The executors therefore need NumPy and Arrow but not this package.
"""
