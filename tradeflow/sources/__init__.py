"""Reading trade tables and files, and writing results."""
