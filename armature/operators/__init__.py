"""DataFrame -> DataFrame building blocks of the experiment analytics."""
