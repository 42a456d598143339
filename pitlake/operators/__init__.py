"""Generic DataFrame transformations. They are domain-agnostic and write no tables."""
