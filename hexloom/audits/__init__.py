"""Data quality audits for raw sources, block integrity and ABI decoding coverage."""
