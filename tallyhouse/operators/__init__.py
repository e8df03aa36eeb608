"""Generic, dataset-agnostic operators on DataFrames and stored tables."""
