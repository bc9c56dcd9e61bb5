"""Table-generic building blocks."""
