"""Statistical models of the readings, fitted from Spark aggregates."""
