"""Models trained on order lines, as an alternative to fixed thresholds and simple aggregates."""
