"""Dataset splitting, preprocessing and classification for the small labelled images."""
