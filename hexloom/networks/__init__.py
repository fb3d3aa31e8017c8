"""Address graph analytics: payment graphs, call graphs and contract similarity."""
