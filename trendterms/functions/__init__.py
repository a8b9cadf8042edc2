"""Column functions: text rules, keyword predicates and token tests."""
