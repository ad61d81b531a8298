"""Column expressions shared by the operators: parsing, labels and exact rounding."""
