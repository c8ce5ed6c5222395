"""Rule evaluation: metrics against labels, back-tests with injected cases and audit sampling."""
