"""Reading landed files and writing the layer tables."""
