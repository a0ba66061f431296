"""Jobs over a folder of line tables: one function of (spark, tables_dir) per result, with SQL statements of the same results."""
