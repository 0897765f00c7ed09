"""DataFrame operators: conform, deduplicate, predict, allocate, learn, check."""
