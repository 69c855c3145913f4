"""End-to-end queries and jobs, grouped by input: baskets, listings and
measurements. Every query function takes ``(spark, source_dir)``."""
