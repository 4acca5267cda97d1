"""Reading inputs with declared schemas and writing dated result tables."""
