"""Reading and writing: JDBC, file shares, CSV, literal tables and dated search indexes."""
