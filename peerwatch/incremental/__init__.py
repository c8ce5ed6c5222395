"""Incrementally updated tables and score history.

Every update takes a batch number and is idempotent: replaying a batch is a no-op, so an
interrupted job can be resumed by rerunning it.
"""
