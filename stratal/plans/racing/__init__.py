"""Motor-racing results: table registry, gold table, reports and analyses."""
