"""Models and limits learned from the measurements."""
