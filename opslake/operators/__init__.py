"""operators of opslake."""
