"""Jobs that curate the dataset directories used to train detectors."""
