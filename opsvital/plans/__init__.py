"""End-to-end jobs (refreshes) and the runnable reports over a landing folder."""
