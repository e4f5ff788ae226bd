"""End-to-end jobs: each reads the tables it needs from a folder and returns or writes results."""
