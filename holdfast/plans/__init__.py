"""End-to-end jobs. Each takes a SparkSession and paths, and writes its own outputs."""
