"""Dataset readers and writers for any URI supported by Spark's Hadoop file systems."""
