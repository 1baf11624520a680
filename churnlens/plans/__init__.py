"""End-to-end jobs and the named ``(spark, base_dir)`` entry points."""
