"""Table-level operators: ``DataFrame -> DataFrame`` functions with explicit parameters."""
