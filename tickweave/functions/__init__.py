"""Column functions: JSON reading, lenient event times, windows and text rendering."""
