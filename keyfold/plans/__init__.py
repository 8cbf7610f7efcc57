"""Named jobs.  Each is a function of (spark, tables_dir) returning a DataFrame."""
