"""Domain-agnostic DataFrame operators. All handle data skew without sending a hot key's rows to a single task."""
