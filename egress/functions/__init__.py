"""Column expressions shared by the operators: types, names, paths, text."""
