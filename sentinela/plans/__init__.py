"""Jobs: each reads the tables from a base folder and returns (or writes) one result."""
