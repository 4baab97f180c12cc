"""I/O for store tables, drop folders and scratch space."""
