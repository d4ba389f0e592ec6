"""Column expressions shared by the archive and its reports."""
