"""Layer builds and the jobs that answer each business question."""
