"""DataFrame-to-DataFrame transformations. They do not read from sources and write only to scratch tables."""
