"""I/O for tables, CSV file drops, working directories and restartable table updates."""
