"""Reports from training logs."""
