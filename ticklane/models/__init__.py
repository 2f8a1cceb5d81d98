"""Models of next-tick direction, trained on the feature tables."""
