"""Raw extract readers and the bronze load."""
