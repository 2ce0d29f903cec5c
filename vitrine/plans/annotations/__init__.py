"""Jobs that flatten, audit and update garment annotations."""
