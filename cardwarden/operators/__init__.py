"""Domain-independent DataFrame operators that are resistant to key skew."""
