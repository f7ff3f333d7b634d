"""Jobs that calculate instalments and interest."""
