"""Training, scoring and persistence of Spark ML models for counts and shortage risk."""
