"""Jobs that report on the current state of the loan book."""
