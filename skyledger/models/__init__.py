"""Statistical models fitted to the readings: trends, cycles, return levels, clusters and forecasts."""
