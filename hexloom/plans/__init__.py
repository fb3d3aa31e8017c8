"""Full builds, incremental loads, backfills and repairs of the decoded tables, plus their downstream models."""
