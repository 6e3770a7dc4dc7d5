"""Models trained on viewing history."""
