"""DataFrame utilities for balancing work across tasks when keys are skewed."""
