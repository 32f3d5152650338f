"""Jobs that take a SparkSession and a folder of tables and return a DataFrame."""
