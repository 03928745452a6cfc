"""DataFrame plans for the warehouse model: staged swaps, prices, flags, the trade table and its marts."""
