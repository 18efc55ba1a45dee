"""Building blocks that keep jobs parallel when one key holds a large share of the rows."""
