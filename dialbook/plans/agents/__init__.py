"""Reports on call centre agents."""
