"""Business rules implemented as DataFrame transformations.

Operators never publish tables or generate random IDs, and the run timestamp is always an argument.
"""
