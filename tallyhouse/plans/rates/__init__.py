"""Reports on the archive of daily exchange rates."""
