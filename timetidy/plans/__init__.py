"""Jobs: each public function takes a SparkSession and a folder of Parquet tables."""
