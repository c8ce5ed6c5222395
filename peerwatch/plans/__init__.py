"""Composable DataFrame plans for the review window, profiles, peer metrics, scores and queue."""
