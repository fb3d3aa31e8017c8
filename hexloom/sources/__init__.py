"""Data sources and sinks: the chain registry, the raw data lake and stored tables."""
