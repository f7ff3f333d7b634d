"""Jobs that build, validate and update the warehouse."""
