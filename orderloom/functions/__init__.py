"""Column expressions shared by the jobs: order line measures, exact ratios and text handling."""
