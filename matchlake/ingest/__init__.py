"""Jobs that fetch pages and load saved pages and scraper records into string-typed raw tables."""
