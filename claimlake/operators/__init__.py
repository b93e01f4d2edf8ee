"""Generic, skew-resistant DataFrame operators. None sends all rows of a key, group or node to a single task."""
