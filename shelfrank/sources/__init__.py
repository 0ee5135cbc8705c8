"""Reading inputs and publishing results."""
