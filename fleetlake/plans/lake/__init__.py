"""Jobs that build and maintain the lake's bronze, silver and gold tables."""
