"""DataFrame-to-DataFrame transformations. They take no storage paths and do not modify any data store."""
