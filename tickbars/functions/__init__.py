"""Column expressions shared by the operators: predicates, rounding, orderings, codecs."""
