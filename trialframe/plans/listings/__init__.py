"""Record-level processing: cleaning, sorting and exporting the rows of a domain."""
