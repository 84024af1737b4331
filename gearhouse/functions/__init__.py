"""Column expressions shared by the cleansing steps, checks and reports."""
