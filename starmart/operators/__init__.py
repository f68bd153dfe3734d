"""Generic, skew-resistant DataFrame operators. None sends all of a hot key's rows to one task."""
