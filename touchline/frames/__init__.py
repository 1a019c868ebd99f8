"""Domain-agnostic DataFrame utilities that preserve parallelism under data skew."""
