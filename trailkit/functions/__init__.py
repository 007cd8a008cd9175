"""Column expressions shared by the operators: tracks, geography, labels and time."""
