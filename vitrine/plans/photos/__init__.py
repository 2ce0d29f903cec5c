"""Jobs that transform, crop and score decoded photos."""
