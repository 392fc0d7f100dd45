"""DataFrame -> DataFrame operators. Each takes plain DataFrames and parameters."""
