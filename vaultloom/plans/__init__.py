"""Jobs that orchestrate operators, reading from and writing to a warehouse."""
