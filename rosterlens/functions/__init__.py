"""Column expressions shared by every directory operator."""
