"""Jobs: read a table root or a store, run the operators, write or return the result."""
