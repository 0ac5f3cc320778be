"""Warehouse jobs: the model graph, loads, full and incremental builds."""
