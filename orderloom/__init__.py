"""Retail sales on Spark: load order lines, normalize them into warehouses, audit them and report on them."""
