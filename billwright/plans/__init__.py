"""End-to-end jobs composed from operators.

``derived`` composes operators lazily for ad-hoc use. The other modules write their results to a
warehouse. Their jobs are idempotent and can be rerun or restarted without creating duplicates.
"""
