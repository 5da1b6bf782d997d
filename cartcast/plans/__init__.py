"""End-to-end jobs and runnable entry points."""
