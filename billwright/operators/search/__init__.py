"""FAQ search operators. Each processes a whole table of questions in one batch job."""
