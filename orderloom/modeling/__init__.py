"""The three warehouse models, and the jobs that incrementally load new data into existing tables."""
