"""ratewise: rating analytics and additive bias models on Spark DataFrames."""
