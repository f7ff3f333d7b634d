"""Jobs that analyse the monthly servicing feed."""
