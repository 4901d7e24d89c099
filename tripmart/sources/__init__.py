"""Reading raw files and stored tables, writing partitioned tables, table contracts."""
