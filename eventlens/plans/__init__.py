"""Ready-made jobs over the raw tables; each takes a session and a data folder."""
