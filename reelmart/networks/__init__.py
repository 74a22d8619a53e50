"""Graph analyses of people who collaborate on titles in the catalogue."""
