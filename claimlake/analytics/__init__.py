"""Analytics reports. Each takes model DataFrames, materialized or not, and returns a DataFrame."""
