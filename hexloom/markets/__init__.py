"""DEX pool swaps, swap-derived prices and sandwich attack detection."""
