"""Jobs: each reads the lake's tables under a root folder and returns one result DataFrame."""
