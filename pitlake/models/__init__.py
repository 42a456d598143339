"""Models that jobs take as parameters: interfaces, adapters for real models, and offline stubs."""
