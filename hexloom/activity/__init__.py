"""Chain activity metrics over time: transactions, senders, gas and fees."""
