"""Multi-stage jobs: report packs and end-to-end pipelines from CSV files to published reports."""
