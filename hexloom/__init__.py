"""Hexloom: typed, decoded and incrementally maintained tables from raw EVM chain data, on Spark."""

__version__ = "0.1.0"
