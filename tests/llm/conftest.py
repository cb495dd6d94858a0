"""The session fixture of the other tests serves these too."""
