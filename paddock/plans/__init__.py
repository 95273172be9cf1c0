"""Query plans: each function builds one lazy DataFrame from a table set."""
