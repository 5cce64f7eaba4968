"""MLlib classifiers and the cross-validation loop that runs them."""
