"""User-level jobs. Each job function takes a session and the folder of raw tables."""
