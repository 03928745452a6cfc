"""Dashboard tables and snapshot publishing."""
