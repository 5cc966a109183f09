"""Jobs that read the tables and compose operators into results."""
