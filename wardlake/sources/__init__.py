"""Storage layer: readers, writers and catalog access."""
