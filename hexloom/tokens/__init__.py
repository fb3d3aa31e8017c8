"""Fungible token and NFT datasets derived from event logs, with exact amounts."""
