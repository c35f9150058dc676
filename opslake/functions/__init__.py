"""functions of opslake."""
