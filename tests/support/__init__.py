"""Test utilities: fixtures, assertions, hand-built data lakes and brute-force reference implementations of the jobs."""
