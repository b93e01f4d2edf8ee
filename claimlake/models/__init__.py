"""Data models: staging tables (silver), marts (gold), and aggregates shared across reports."""
