"""DataFrame-to-DataFrame operators over file, node and inventory tables."""
