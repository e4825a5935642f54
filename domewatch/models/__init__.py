"""Models trained on the archive and on fleet readings."""
