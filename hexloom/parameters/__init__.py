"""Decoded call and event parameters, exposed as rows and typed columns for querying."""
