"""Build, validate and update the star schema: one loan fact table and four dimensions."""
