"""Jobs of (spark, data_dir) that chain operators from the source tables to results."""
