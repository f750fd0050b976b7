"""Operators shared across jobs: value offloading and rehydration, column constraints, updates and skew handling."""
