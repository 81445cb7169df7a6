"""Column expressions: packet byte readers, clocks and text parsing."""
