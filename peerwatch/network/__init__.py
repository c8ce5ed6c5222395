"""Graph-based risk analysis: shared devices, shared merchants and trading communities."""
