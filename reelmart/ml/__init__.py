"""Machine learning models: two classifiers, channel segmentation and an upload forecast."""
