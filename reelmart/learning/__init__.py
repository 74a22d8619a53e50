"""ML models trained on the catalogue to impute missing values and find similar titles."""
