"""End-to-end jobs that write: the market report, one day's refresh, a rebuild from pages."""
