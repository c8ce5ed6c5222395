"""Periodic review jobs: metrics, scores, queues, evaluation against known cases and reporting."""
