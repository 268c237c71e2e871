"""Jobs: the model build, ingestion, training, scoring and the daily run."""
