"""Export readers and table storage for any file system supported by Spark."""
