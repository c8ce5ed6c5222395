"""ML challenger models for the hand-tuned rules. They do not contribute to the standard scores."""
