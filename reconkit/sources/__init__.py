"""Reading input tables and publishing outputs."""
