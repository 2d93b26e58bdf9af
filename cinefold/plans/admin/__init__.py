"""Admin queries for editors: searches, filters, sorted lists and film links."""
