"""The extract, transform and deliver stages, and the pipelines that chain them."""
