"""End-to-end plans that chain operators: cleaning, the trip table, trajectory loading, profiles."""
