"""A warehouse for catalogues of films and TV shows, built from Spark jobs."""

__version__ = "0.1.0"
