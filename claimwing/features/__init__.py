"""Feature engineering: column definitions, dataset splits, historical delay rates and encoding."""
