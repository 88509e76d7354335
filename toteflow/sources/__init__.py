"""Reading input tables, order files, feed files and databases, and publishing output tables."""
