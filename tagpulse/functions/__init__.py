"""Column expressions shared by the operators: typed JSON access, instants and vector arithmetic."""
