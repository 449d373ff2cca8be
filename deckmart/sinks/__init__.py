"""Publishing results: versioned tables with an atomic switch, and destinations."""
