"""Reports over collected posts and press articles."""
