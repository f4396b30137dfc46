"""Warehouse metrics outside of fraud detection: transaction activity, terminal fleet size and feed health."""
