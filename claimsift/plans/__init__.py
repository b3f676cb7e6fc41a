"""End-to-end plans: the staged daily screening and the table-folder entry points of every query."""
