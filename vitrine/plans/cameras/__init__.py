"""Jobs for face analysis and person tracking in recorded video."""
