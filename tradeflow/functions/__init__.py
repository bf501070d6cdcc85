"""Column-to-Column building blocks: time, side, number and CSV-line handling."""
