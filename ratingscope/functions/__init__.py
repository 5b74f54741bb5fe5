"""Column expressions shared by readers, operators and reports."""
