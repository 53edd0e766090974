"""DataFrame transformations. They are independent of storage paths, so they can be composed in any job."""
