"""Column helpers and exact distributed order statistics."""
