"""Machine learning models for funds and investors, with features and training run in Spark."""
