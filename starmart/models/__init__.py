"""Statistical models fitted to the connection log and the fact table."""
