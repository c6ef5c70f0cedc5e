"""Models trained on the transaction change log to impute missing values and flag records for review."""
