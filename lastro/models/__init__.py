"""MLlib models of receivable and client behaviour."""
