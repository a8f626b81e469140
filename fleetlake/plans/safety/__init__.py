"""Safety incident analysis by driver, location and context."""
