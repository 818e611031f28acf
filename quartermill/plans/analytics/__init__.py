"""Rankings, changes over time, and comparisons of series with population."""
