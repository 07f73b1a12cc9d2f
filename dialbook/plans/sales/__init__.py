"""Reports based on orders rather than leads."""
