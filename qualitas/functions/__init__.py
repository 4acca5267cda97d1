"""Column expressions shared by the operators: checks, flag handling, labels."""
