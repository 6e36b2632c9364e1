"""Row-level operators: DataFrame-to-DataFrame steps built from Spark column expressions."""
