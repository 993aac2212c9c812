"""Read-only analyses of readings and documents. Each takes DataFrames and returns a DataFrame."""
