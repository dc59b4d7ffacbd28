"""Models trained on the stored tables. Each is saved to a folder and loaded from there for inference."""
