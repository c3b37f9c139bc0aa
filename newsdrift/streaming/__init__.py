"""Streaming versions of the loads and aggregations.

Late data is always accepted, so there are no watermarks. State is stored in the output tables rather than in
executor memory: each micro-batch is merged into them in a single idempotent write.
"""
