"""End-to-end jobs and ``(spark, data_dir)`` entry points over a folder of tables."""
