"""Reports on the current loan portfolio. Loans of every status are included; exposure is the sum of principal."""
