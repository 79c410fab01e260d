"""Models trained on a table's own rows for missing-value imputation and record linkage."""
