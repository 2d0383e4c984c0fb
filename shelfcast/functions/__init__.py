"""Column expressions, and the three small numeric kernels that run inside tasks."""
