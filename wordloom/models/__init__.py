"""Models trained on the corpus. A fitted model is a named tuple of DataFrames."""
