"""End-to-end jobs over stored tables; each takes the session and the folder holding the tables."""
