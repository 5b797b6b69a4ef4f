"""Domain-agnostic DataFrame operators that handle data skew from hot keys."""
