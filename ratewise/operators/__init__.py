"""DataFrame -> DataFrame transformations over apps and reviews."""
