"""streaming of opslake."""
