"""Sources: stored market data tables, and logs that are read as streams."""
