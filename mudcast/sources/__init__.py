"""I/O for reading inputs, calling the weather service and writing results."""
