"""Station list analysis: route points, drafts, and validation of events against the list."""
